-- The rows of `records` with their sixteen nested fields. Members are reversed so that the last of a name wins.
WITH objects AS (
    SELECT *,
        CASE WHEN try(json_type(org)) = 'OBJECT' THEN org END AS o,
        CASE WHEN try(json_type(application_details)) = 'OBJECT' THEN application_details END AS a
    FROM records
), members AS (
    SELECT * EXCLUDE (o, a),
        list_reverse(json_keys(o)) AS o_names, list_reverse(json_extract(o, '$.*')) AS o_values,
        list_reverse(json_keys(a)) AS a_names, list_reverse(json_extract(a, '$.*')) AS a_values
    FROM objects
)
SELECT * EXCLUDE (o_names, o_values, a_names, a_values),
    a_values[list_position(a_names, 'application_name')] ->> '$' AS application_name,
    a_values[list_position(a_names, 'service_domain')] ->> '$' AS service_domain,
    a_values[list_position(a_names, 'usage_channel')] ->> '$' AS usage_channel,
    a_values[list_position(a_names, 'use_case')] ->> '$' AS use_case,
    o_values[list_position(o_names, 'org_type')] ->> '$' AS org_type,
    o_values[list_position(o_names, 'org_name')] ->> '$' AS org_name,
    o_values[list_position(o_names, 'org_website')] ->> '$' AS org_website,
    o_values[list_position(o_names, 'org_address')] ->> '$' AS org_address,
    o_values[list_position(o_names, 'pincode')] ->> '$' AS pincode,
    o_values[list_position(o_names, 'state')] ->> '$' AS state,
    o_values[list_position(o_names, 'city')] ->> '$' AS city,
    o_values[list_position(o_names, 'industry_type')] ->> '$' AS industry_type,
    CASE o_values[list_position(o_names, 'is_startup')]::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS is_startup,
    CASE o_values[list_position(o_names, 'is_dpiit_certified')]::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS is_dpiit_certified,
    CASE o_values[list_position(o_names, 'is_interested_in_api_integration')]::VARCHAR
        WHEN 'true' THEN true WHEN 'false' THEN false END AS is_interested_in_api_integration,
    o_values[list_position(o_names, 'gst')] ->> '$' AS gst
FROM members
