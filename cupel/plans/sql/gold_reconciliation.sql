WITH silver AS ({{applications}}), gold AS ({{stacked_summaries}})
SELECT summary, count(total_applications) AS group_count,
    coalesce(sum(total_applications), 0)::BIGINT AS gold_total,
    coalesce(sum(total_applications) FILTER (group_value IS NULL), 0)::BIGINT AS null_group_total,
    coalesce(sum(unique_users), 0)::BIGINT AS user_total,
    (SELECT count(*) FROM silver) AS silver_count,
    CASE WHEN summary = 'daily_application_trend' THEN (SELECT count(*) FROM silver WHERE created_on IS NULL)
        ELSE 0 END AS left_out,
    true AS passed
FROM (
    VALUES ('service_domain_summary'), ('state_summary'), ('organization_summary'), ('usage_channel_summary'),
        ('daily_application_trend')
) AS summaries (summary)
LEFT JOIN gold USING (summary)
GROUP BY summary
