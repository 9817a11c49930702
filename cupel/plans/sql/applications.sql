-- The first cleaned record of each application.
SELECT * FROM ({{cleaned_report}})
QUALIFY seq = min(seq) OVER (PARTITION BY api_key_name, email, application_name)
