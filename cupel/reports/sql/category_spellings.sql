WITH spellings AS (
    SELECT field_name, spelling, count(*) AS total_applications,
        translate(trim(spelling, ' ' || chr(9) || chr(13) || chr(10) || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS category
    FROM (SELECT service_domain, usage_channel, org_type, industry_type, state, city FROM ({{applications}}))
    UNPIVOT (spelling FOR field_name IN (service_domain, usage_channel, org_type, industry_type, state, city))
    GROUP BY field_name, spelling
)
SELECT field_name, spelling,
    first_value(spelling) OVER (PARTITION BY field_name, category ORDER BY total_applications DESC, spelling)
        AS main_spelling,
    total_applications
FROM spellings
WHERE category != ''
QUALIFY spelling != main_spelling
