SELECT seq, api_key_name, email, org_name, application_name, created_on, updated_on FROM ({{cleaned_report}})
