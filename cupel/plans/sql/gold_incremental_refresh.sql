WITH later AS (
    SELECT org_name, count(*) AS total_applications, count(DISTINCT email) AS unique_users,
        count(DISTINCT service_domain) AS service_domains_used
    FROM ({{merged_applications}})
    GROUP BY org_name
)
SELECT coalesce(later.org_name, earlier.org_name) AS org_name,
    coalesce(earlier.total_applications, 0) AS old_applications,
    coalesce(later.total_applications, 0) AS total_applications,
    coalesce(later.unique_users, 0) AS unique_users,
    coalesce(later.service_domains_used, 0) AS service_domains_used,
    CASE WHEN earlier.total_applications IS NULL THEN 'added' WHEN later.total_applications IS NULL THEN 'removed'
        WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'unchanged' END AS change_type
FROM ({{gold_organization_summary}}) AS earlier
FULL JOIN later ON earlier.org_name IS NOT DISTINCT FROM later.org_name
