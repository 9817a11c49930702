-- Every landed record, cleaned.
WITH records AS (SELECT * FROM report_records)
SELECT * FROM ({{cleaned_records}})
