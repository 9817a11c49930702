SELECT api_key_name, email, application_name, seq, service_domain, usage_channel, org_name, state,
    created_on, updated_on, count(*) OVER application AS copies
FROM ({{cleaned_report}})
WINDOW application AS (PARTITION BY api_key_name, email, application_name)
QUALIFY row_number() OVER (application ORDER BY updated_on DESC NULLS LAST, seq DESC) = 1
