WITH moves AS (
    SELECT unnest(['service_domain', 'usage_channel', 'org_name', 'state']) AS field_name,
        unnest([kept.service_domain, kept.usage_channel, kept.org_name, kept.state]) AS old_value,
        unnest([merged.service_domain, merged.usage_channel, merged.org_name, merged.state]) AS new_value
    FROM ({{applications}}) AS kept
    JOIN ({{merged_applications}}) AS merged
        ON kept.api_key_name IS NOT DISTINCT FROM merged.api_key_name
        AND kept.email IS NOT DISTINCT FROM merged.email
        AND kept.application_name IS NOT DISTINCT FROM merged.application_name
)
SELECT field_name, old_value, new_value, count(*) AS total_applications
FROM moves
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
