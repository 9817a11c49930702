WITH uses AS (
    SELECT org_name, service_domain, count(*) OVER (PARTITION BY service_domain) AS reach
    FROM ({{applications}})
    WHERE org_name != '' AND service_domain != ''
    GROUP BY org_name, service_domain
)
SELECT a.service_domain AS domain_a, b.service_domain AS domain_b, count(*) AS organizations_both,
    a.reach AS organizations_a, b.reach AS organizations_b,
    count(*) * (SELECT count(DISTINCT org_name) FROM uses) / (a.reach * b.reach) AS lift
FROM uses AS a JOIN uses AS b ON a.org_name = b.org_name AND a.service_domain < b.service_domain
GROUP BY domain_a, domain_b, organizations_a, organizations_b
