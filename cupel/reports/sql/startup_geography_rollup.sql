SELECT ['city', 'state', NULL, 'all'][grouping(state, city) + 1] AS geo_level, state, city,
    count(DISTINCT org_name) AS organizations,
    count(DISTINCT org_name) FILTER (is_startup) AS startups,
    count(DISTINCT org_name) FILTER (is_startup AND is_dpiit_certified) AS certified_startups,
    count(DISTINCT org_name) FILTER (is_interested_in_api_integration) AS interested
FROM ({{applications}})
WHERE org_name != ''
GROUP BY ROLLUP (state, city)
