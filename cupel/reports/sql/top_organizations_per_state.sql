WITH shares AS (
    SELECT state, org_name, count(*) AS total_applications,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
    FROM ({{applications}})
    GROUP BY state, org_name
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY total_applications DESC, org_name)::INT AS place,
    org_name, total_applications, state_share
FROM shares
WHERE org_name != ''
QUALIFY place <= 3
