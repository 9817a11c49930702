WITH dated AS (
    SELECT email, created_on::DATE AS day, min(created_on::DATE) OVER (PARTITION BY email) AS joined
    FROM ({{applications}})
    WHERE created_on IS NOT NULL
)
SELECT today::VARCHAR AS application_date,
    count(*) FILTER (day = today) AS total_applications,
    count(*) FILTER (day > today - 7) AS applications_7d,
    count(*) AS cumulative_applications,
    count(DISTINCT email) FILTER (day > today - 30) AS unique_users_30d,
    count(DISTINCT email) FILTER (joined = today) AS new_users
FROM (SELECT DISTINCT day AS today FROM dated) JOIN dated ON day <= today
GROUP BY today
