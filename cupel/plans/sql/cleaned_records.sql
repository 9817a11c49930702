-- The rows of `records`, flattened, trimmed and with times in UTC; the raw times stay as `..._text`.
WITH patterns AS (
    SELECT *,
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?)? *' AS in_utc,
        ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?[+-]\d\d:\d\d *' AS with_offset
    FROM ({{flattened_records}})
)
SELECT * EXCLUDE (in_utc, with_offset) REPLACE (
    trim(api_key_name, ' ') AS api_key_name,
    trim(email, ' ') AS email,
    trim(org_name, ' ') AS org_name,
    trim(application_name, ' ') AS application_name,
    CASE WHEN regexp_full_match(created_on, in_utc) THEN try_cast(trim(created_on) AS TIMESTAMP)
        WHEN regexp_full_match(created_on, with_offset)
            THEN make_timestamp(epoch_us(try_cast(trim(created_on) AS TIMESTAMPTZ)))
    END AS created_on,
    CASE WHEN regexp_full_match(updated_on, in_utc) THEN try_cast(trim(updated_on) AS TIMESTAMP)
        WHEN regexp_full_match(updated_on, with_offset)
            THEN make_timestamp(epoch_us(try_cast(trim(updated_on) AS TIMESTAMPTZ)))
    END AS updated_on
), created_on AS created_on_text, updated_on AS updated_on_text
FROM patterns
