WITH records AS (SELECT seq, org, application_details FROM report_records)
SELECT * EXCLUDE (org, application_details) FROM ({{flattened_records}})
