WITH records AS ({{line_records}}), silver AS (
    SELECT * FROM ({{cleaned_records}})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY api_key_name, email, application_name)
)
SELECT created_on::DATE::VARCHAR AS application_date, count(*) AS total_applications,
    count(DISTINCT email) AS unique_users
FROM silver
WHERE created_on IS NOT NULL
GROUP BY application_date
