-- The applications that the interest model scores, with their own answer.
SELECT api_key_name, email, application_name, is_interested_in_api_integration AS interested
FROM ({{applications}})
WHERE interested IS NULL OR created_on IS NULL OR created_on >= '2025-04-01'
