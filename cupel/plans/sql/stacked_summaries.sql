-- The five summaries of the rows of `silver`, as one list.
SELECT 'service_domain_summary' AS summary, service_domain AS group_value, count(*) AS total_applications,
    count(DISTINCT email) AS unique_users, count(DISTINCT org_name) AS unique_organizations,
    NULL::BIGINT AS service_domains_used
FROM silver GROUP BY service_domain
UNION ALL
SELECT 'state_summary', state, count(*), count(DISTINCT email), count(DISTINCT org_name), NULL
FROM silver GROUP BY state
UNION ALL
SELECT 'organization_summary', org_name, count(*), count(DISTINCT email), NULL, count(DISTINCT service_domain)
FROM silver GROUP BY org_name
UNION ALL
SELECT 'usage_channel_summary', usage_channel, count(*), count(DISTINCT email), NULL, NULL
FROM silver GROUP BY usage_channel
UNION ALL
SELECT 'daily_application_trend', created_on::DATE::VARCHAR, count(*), count(DISTINCT email), NULL, NULL
FROM silver WHERE created_on IS NOT NULL GROUP BY 2
