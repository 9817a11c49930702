-- The first cleaned record of each application in each pull.
WITH records AS (SELECT * FROM report_snapshots)
SELECT * FROM ({{cleaned_records}})
QUALIFY seq = min(seq) OVER (PARTITION BY pull_date, api_key_name, email, application_name)
