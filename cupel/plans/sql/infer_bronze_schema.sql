SELECT field_name, (SELECT count(*) FROM ({{object_lines}})) - count(*) AS missing_count,
    count(*) FILTER (json_kind = 'null') AS null_count,
    count(*) FILTER (json_kind = 'boolean') AS boolean_count,
    count(*) FILTER (json_kind = 'integer') AS integer_count,
    count(*) FILTER (json_kind = 'fraction') AS fraction_count,
    count(*) FILTER (json_kind = 'string') AS string_count,
    count(*) FILTER (json_kind IN ('array', 'object')) AS nested_count,
    CASE WHEN string_count + nested_count > 0 THEN 'string'
        WHEN sign(boolean_count) + sign(integer_count) + sign(fraction_count) > 1 THEN 'conflict'
        WHEN boolean_count > 0 THEN 'boolean' WHEN integer_count > 0 THEN 'bigint'
        WHEN fraction_count > 0 THEN 'double' ELSE 'undetermined' END AS inferred_type
FROM ({{normalize_record_fields}})
GROUP BY field_name
