WITH cleaned AS ({{cleaned_report}}), json_fields AS (
    SELECT seq, 'org' AS field_name, org AS raw_value FROM cleaned
    UNION ALL SELECT seq, 'application_details', application_details FROM cleaned
)
SELECT seq, field_name, CASE WHEN json_valid(raw_value) THEN 'not_an_object' ELSE 'invalid_json' END AS reason, raw_value
FROM json_fields WHERE raw_value IS NOT NULL AND try(json_type(raw_value)) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT seq, 'created_on', 'bad_timestamp', created_on_text
FROM cleaned WHERE created_on_text IS NOT NULL AND created_on IS NULL
UNION ALL
SELECT seq, 'updated_on', 'bad_timestamp', updated_on_text
FROM cleaned WHERE updated_on_text IS NOT NULL AND updated_on IS NULL
