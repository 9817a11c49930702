SELECT date_trunc('hour', _ingestion_timestamp) AS load_hour, count(*) AS records,
    count(*) FILTER (
        org IS NOT NULL AND try(json_type(org)) IS DISTINCT FROM 'OBJECT'
        OR application_details IS NOT NULL AND try(json_type(application_details)) IS DISTINCT FROM 'OBJECT'
    ) AS bad_json,
    count(*) FILTER (
        created_on_text IS NOT NULL AND created_on IS NULL OR updated_on_text IS NOT NULL AND updated_on IS NULL
    ) AS bad_time,
    count(*) - count(*) FILTER (api_key_name != '' AND email != '' AND application_name != '') AS incomplete_key,
    count(*) FILTER (updated_on + INTERVAL 24 HOUR < _ingestion_timestamp) AS late
FROM ({{cleaned_updates}})
GROUP BY load_hour
