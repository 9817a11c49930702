WITH texts AS (
    SELECT seq, 'org' AS source, org AS text,
        ['org_type', 'org_name', 'org_website', 'org_address', 'pincode', 'state', 'city', 'industry_type',
            'is_startup', 'is_dpiit_certified', 'is_interested_in_api_integration', 'gst'] AS declared
    FROM report_records
    UNION ALL
    SELECT seq, 'application_details', application_details,
        ['application_name', 'service_domain', 'usage_channel', 'use_case']
    FROM report_records
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts
), members AS (
    SELECT seq, source, declared, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS type,
        generate_subscripts(json_keys(object), 1) AS position
    FROM objects
), kinds AS (
    SELECT source, field_name, declared,
        CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'DOUBLE' THEN 'fraction'
            WHEN type LIKE '%BIGINT' THEN 'integer' ELSE lower(type) END AS json_kind
    FROM members
    QUALIFY position = max(position) OVER (PARTITION BY seq, source, field_name)
)
SELECT source, field_name, json_kind, count(*) AS records,
    CASE WHEN NOT list_contains(declared, lower(field_name)) THEN 'ignored'
        WHEN NOT list_contains(declared, field_name) THEN 'miscased'
        WHEN json_kind IN ('null', if(starts_with(field_name, 'is_'), 'boolean', 'string')) THEN 'kept'
        ELSE if(starts_with(field_name, 'is_'), 'nulled', 'as_text') END AS treatment
FROM kinds
GROUP BY ALL
