WITH entries AS (
    SELECT seq, email, unnest(
        CASE try(json_type(plugin_details))
            WHEN 'ARRAY' THEN json_extract(plugin_details, '$[*]') WHEN 'OBJECT' THEN [json(plugin_details)] END
    ) AS entry
    FROM ({{applications}})
), members AS (
    SELECT *, list_reverse(json_keys(entry)) AS names, list_reverse(json_extract(entry, '$.*')) AS contents,
        contents[list_position(names, 'name')] AS name, contents[list_position(names, 'enabled')] AS enabled
    FROM entries
)
SELECT name ->> '$' AS plugin_name, count(*) AS entries, count(DISTINCT seq) AS total_applications,
    count(DISTINCT seq) FILTER (enabled::VARCHAR = 'true') AS enabled_applications,
    count(DISTINCT email) AS unique_users
FROM members
WHERE json_type(name) = 'VARCHAR' AND plugin_name != ''
GROUP BY plugin_name
