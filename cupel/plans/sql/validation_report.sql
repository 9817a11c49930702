WITH silver AS ({{applications}}), gold AS ({{stacked_summaries}}), sizes AS (
    SELECT (SELECT count(*) FROM report_records) AS bronze_rows, (SELECT count(*) FROM silver) AS silver_rows
)
SELECT 1 AS check_no, 'bronze' AS table_name, 'exists_with_rows' AS check_name, bronze_rows AS row_count,
    NULL::BIGINT AS removed, bronze_rows > 0 AS passed
FROM sizes
UNION ALL
SELECT 2, 'silver', 'exists_with_rows', silver_rows, NULL, silver_rows > 0 FROM sizes
UNION ALL
SELECT 3, 'silver', 'not_above_bronze', silver_rows, bronze_rows - silver_rows, silver_rows <= bronze_rows FROM sizes
UNION ALL
SELECT check_no, summary, 'exists_with_rows', count(total_applications), NULL, count(total_applications) > 0
FROM (
    VALUES (4, 'service_domain_summary'), (5, 'state_summary'), (6, 'organization_summary'),
        (7, 'usage_channel_summary'), (8, 'daily_application_trend')
) AS checks (check_no, summary)
LEFT JOIN gold USING (summary)
GROUP BY check_no, summary
