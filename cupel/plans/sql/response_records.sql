-- The records of the accepted responses: bronze without its load time.
WITH accepted AS (
    SELECT response_id, try(json_extract(body, '$[*]')) AS elements
    FROM report_responses JOIN ({{response_verdicts}}) USING (response_id)
    WHERE verdict = 'accepted'
), landed AS (
    SELECT response_id, (generate_subscripts(elements, 1) - 1)::INT AS record_position, unnest(elements) AS record
    FROM accepted
)
SELECT * FROM ({{report_fields}})
