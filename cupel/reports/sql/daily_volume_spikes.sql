WITH days AS (
    SELECT service_domain, created_on::DATE AS day, count(*) AS total_applications,
        count(DISTINCT email) AS unique_users
    FROM ({{applications}})
    WHERE created_on IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.total_applications), 0) FROM days AS earlier
        WHERE earlier.service_domain IS NOT DISTINCT FROM days.service_domain
            AND earlier.day BETWEEN days.day - 28 AND days.day - 1
    ) AS weeks_before
    FROM days
)
SELECT service_domain, day::VARCHAR AS application_date, total_applications, unique_users, weeks_before / 28 AS baseline
FROM compared
WHERE total_applications >= 2 AND total_applications * 28 > weeks_before * 3
