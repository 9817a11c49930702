SELECT pull_date, bronze_count, count(*) AS silver_count, bronze_count - count(*) AS removed,
    count(DISTINCT [service_domain]) AS domain_rows, count(DISTINCT [state]) AS state_rows,
    count(DISTINCT [org_name]) AS organization_rows, count(DISTINCT [usage_channel]) AS channel_rows,
    count(DISTINCT created_on::DATE) AS trend_rows, count(created_on) > 0 AS passed
FROM ({{applications_per_pull}}) JOIN ({{pull_calendar}}) USING (pull_date)
GROUP BY pull_date, bronze_count
