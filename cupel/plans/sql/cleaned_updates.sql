-- Every landed update, cleaned.
WITH records AS (SELECT * FROM report_updates)
SELECT * FROM ({{cleaned_records}})
