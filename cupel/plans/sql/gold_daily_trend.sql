SELECT created_on::DATE::VARCHAR AS application_date, count(*) AS total_applications,
    count(DISTINCT email) AS unique_users
FROM ({{applications}})
WHERE created_on IS NOT NULL
GROUP BY application_date
