SELECT org_name, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
    count(DISTINCT service_domain) AS service_domains_used
FROM ({{applications}})
GROUP BY org_name
