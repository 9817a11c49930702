-- The counts that the sketched summaries estimate.
SELECT summary || '_summary', group_value, count(*), count(DISTINCT email), count(DISTINCT org_name)
FROM ({{applications}})
UNPIVOT INCLUDE NULLS (group_value FOR summary IN (service_domain, state, usage_channel))
GROUP BY ALL
