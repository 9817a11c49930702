SELECT api_key_name, email, application_name, service_domain, usage_channel, org_name, state,
    created_on, updated_on, _ingestion_timestamp, outcome
FROM ({{merged_applications}})
