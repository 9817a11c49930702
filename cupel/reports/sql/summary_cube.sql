SELECT grouping(state, service_domain, usage_channel)::INT AS rolled_up, state, service_domain, usage_channel,
    count(*) AS total_applications, count(DISTINCT email) AS unique_users,
    count(DISTINCT org_name) AS unique_organizations
FROM ({{applications}})
GROUP BY CUBE (state, service_domain, usage_channel)
HAVING total_applications > 0
