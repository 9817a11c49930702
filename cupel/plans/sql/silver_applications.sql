SELECT api_key_name, email, application_name, service_domain, usage_channel, use_case,
    org_type, org_name, org_website, org_address, pincode, state, city, industry_type,
    is_startup, is_dpiit_certified, is_interested_in_api_integration, gst,
    created_on, updated_on, hackathon_details, parikshan_application, plugin_details, _ingestion_timestamp
FROM ({{applications}})
