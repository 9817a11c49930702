-- The applications with a use case, their given domain, and whether the domain model trains on them.
SELECT api_key_name, email, application_name, nullif(lower(trim(service_domain, ' ')), '') AS given_domain,
    coalesce(given_domain IS NOT NULL AND created_on < '2025-04-01', false) AS trains
FROM ({{applications}})
WHERE use_case != ''
