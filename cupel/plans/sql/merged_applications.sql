-- Each application's newest version among its stored row and its updates.
WITH versions AS (
    SELECT *, NULL::BIGINT AS update_seq FROM ({{applications}})
    UNION ALL
    SELECT *, seq FROM ({{cleaned_updates}})
)
SELECT *, count(update_seq) OVER application AS updates_seen,
    CASE WHEN update_seq IS NULL THEN 'kept'
        WHEN bool_or(update_seq IS NULL) OVER application THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM versions
WINDOW application AS (PARTITION BY api_key_name, email, application_name)
QUALIFY row_number() OVER (application ORDER BY updated_on DESC NULLS LAST, update_seq DESC NULLS LAST) = 1
