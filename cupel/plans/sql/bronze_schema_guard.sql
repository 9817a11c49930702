WITH days AS (
    SELECT landed_at::DATE AS load_date, count(*) AS records,
        list_distinct(flatten(list(json_keys(record)))) AS seen,
        ['api_key_name', 'email', 'org', 'application_details', 'created_on', 'updated_on',
            'hackathon_details', 'parikshan_application', 'plugin_details'] AS known
    FROM ({{object_lines}})
    GROUP BY load_date
), compared AS (
    SELECT load_date, records,
        list_sort([name FOR name IN seen IF name NOT IN known]) AS added,
        list_sort([name FOR name IN known IF name NOT IN seen]) AS lacking
    FROM days
)
SELECT load_date, records, coalesce(array_to_string(added, ','), '') AS new_fields,
    coalesce(array_to_string(lacking, ','), '') AS absent_fields, len(added) = 0 AS accepted,
    coalesce(arg_max(records, load_date) FILTER (len(added) = 0) OVER (ORDER BY load_date), 0) AS table_rows
FROM compared
