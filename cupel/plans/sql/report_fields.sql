-- The rows of `landed` with the nine report fields of their JSON object `record`, as text.
SELECT * EXCLUDE (record, names, texts),
    texts[list_position(names, 'api_key_name')] AS api_key_name,
    texts[list_position(names, 'email')] AS email,
    texts[list_position(names, 'org')] AS org,
    texts[list_position(names, 'application_details')] AS application_details,
    texts[list_position(names, 'created_on')] AS created_on,
    texts[list_position(names, 'updated_on')] AS updated_on,
    texts[list_position(names, 'hackathon_details')] AS hackathon_details,
    texts[list_position(names, 'parikshan_application')] AS parikshan_application,
    texts[list_position(names, 'plugin_details')] AS plugin_details
FROM (
    SELECT *, list_reverse(json_keys(record)) AS names, list_reverse(json_extract_string(record, '$.*')) AS texts
    FROM landed
)
