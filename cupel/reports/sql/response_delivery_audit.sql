WITH judged AS (
    SELECT *,
        verdict = 'accepted' AND response_id > min(response_id) OVER (PARTITION BY verdict, body) AS is_repeat
    FROM report_responses JOIN ({{response_verdicts}}) USING (response_id)
)
SELECT date_trunc('hour', fetched_at) AS fetch_hour,
    count(*) AS responses,
    count(*) FILTER (verdict IN ('no_response', 'http_error')) AS failed,
    count(*) FILTER (verdict IN ('invalid_json', 'empty', 'not_records')) AS unusable,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    coalesce(sum(record_count), 0)::BIGINT AS records,
    count(*) FILTER (is_repeat) AS repeats,
    coalesce(sum(record_count) FILTER (is_repeat), 0)::BIGINT AS repeated_records
FROM judged
GROUP BY fetch_hour
