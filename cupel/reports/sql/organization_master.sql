WITH aged AS (
    SELECT *, row_number() OVER (ORDER BY updated_on NULLS FIRST, seq) AS recency
    FROM ({{applications}})
    WHERE org_name != ''
)
SELECT org_name,
    arg_max(nullif(org_type, ''), recency) AS org_type,
    arg_max(nullif(org_website, ''), recency) AS org_website,
    arg_max(nullif(state, ''), recency) AS state,
    arg_max(nullif(city, ''), recency) AS city,
    arg_max(nullif(industry_type, ''), recency) AS industry_type,
    arg_max(nullif(gst, ''), recency) AS gst,
    arg_max(is_startup, recency) AS is_startup,
    min(created_on) AS first_created_on, count(*) AS total_applications
FROM aged
GROUP BY org_name
