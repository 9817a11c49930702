WITH saves AS (
    SELECT *, updated_on > lag(updated_on) OVER (PARTITION BY email ORDER BY updated_on) + INTERVAL 30 MINUTE AS paused
    FROM ({{cleaned_updates}})
    WHERE updated_on IS NOT NULL AND email != ''
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY email ORDER BY updated_on) AS session FROM saves
)
SELECT email, min(updated_on) AS session_start, max(updated_on) AS session_end, count(*) AS records,
    count(DISTINCT [api_key_name, application_name]) AS applications
FROM numbered
GROUP BY email, session
