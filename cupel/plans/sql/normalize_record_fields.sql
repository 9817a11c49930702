WITH fields AS (
    SELECT line_id, key AS field_name, value ->> '$' AS text,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
            WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer' ELSE 'fraction' END AS json_kind
    FROM ({{object_lines}}), json_each(record)
    QUALIFY id = max(id) OVER (PARTITION BY line_id, key)
)
SELECT line_id, field_name, json_kind,
    CASE WHEN json_kind IN ('string', 'boolean', 'integer') THEN text END AS scalar_text,
    CASE WHEN json_kind IN ('fraction', 'array', 'object') THEN text END AS json_text
FROM fields
