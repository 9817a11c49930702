SELECT row_number() OVER (ORDER BY total_applications DESC, org_name NULLS LAST)::INT AS place, *
FROM ({{gold_organization_summary}})
QUALIFY place <= 10
