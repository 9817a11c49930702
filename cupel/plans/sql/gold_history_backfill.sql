SELECT pull_date, service_domain, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
    count(DISTINCT org_name) AS unique_organizations
FROM ({{applications_per_pull}})
GROUP BY pull_date, service_domain
