WITH records AS ({{response_records}}), silver AS (
    SELECT * FROM ({{cleaned_records}})
    QUALIFY row_number() OVER (
        PARTITION BY api_key_name, email, application_name ORDER BY response_id, record_position) = 1
)
SELECT * FROM ({{stacked_summaries}})
