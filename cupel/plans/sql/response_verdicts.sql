WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json(body) END AS value FROM report_responses
), judged AS (
    SELECT *,
        CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code BETWEEN 400 AND 599 THEN 'http_error'
            WHEN value IS NULL THEN 'invalid_json'
            WHEN value::VARCHAR IN ('[]', '{}', '""', 'null', 'false') THEN 'empty'
            WHEN try_cast(value::VARCHAR AS DOUBLE) = 0 THEN 'empty'
            WHEN list_distinct(json_type(value, '$[*]')) != ['OBJECT'] THEN 'not_records'
            ELSE 'accepted' END AS verdict
    FROM parsed
)
SELECT response_id, verdict, CASE WHEN verdict = 'accepted' THEN json_array_length(value)::BIGINT END AS record_count
FROM judged
