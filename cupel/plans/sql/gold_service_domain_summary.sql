SELECT service_domain, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
    count(DISTINCT org_name) AS unique_organizations
FROM ({{applications}})
GROUP BY service_domain
