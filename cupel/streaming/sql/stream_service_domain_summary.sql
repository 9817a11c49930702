WITH current_versions AS (
    SELECT * FROM ({{cleaned_updates}})
    QUALIFY row_number() OVER (
        PARTITION BY api_key_name, email, application_name ORDER BY updated_on DESC NULLS LAST, seq DESC) = 1
)
SELECT service_domain, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
    count(DISTINCT org_name) AS unique_organizations
FROM current_versions
GROUP BY service_domain
