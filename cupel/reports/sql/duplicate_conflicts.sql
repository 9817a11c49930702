SELECT api_key_name, email, application_name, count(*) AS copies, min(seq) AS first_seq,
    concat_ws(',',
        CASE WHEN count(DISTINCT [created_on]) > 1 THEN 'created_on' END,
        CASE WHEN count(DISTINCT [org_name]) > 1 THEN 'org_name' END,
        CASE WHEN count(DISTINCT [service_domain]) > 1 THEN 'service_domain' END,
        CASE WHEN count(DISTINCT [state]) > 1 THEN 'state' END,
        CASE WHEN count(DISTINCT [usage_channel]) > 1 THEN 'usage_channel' END
    ) AS conflicting_fields
FROM ({{cleaned_report}})
GROUP BY api_key_name, email, application_name
HAVING copies > 1
