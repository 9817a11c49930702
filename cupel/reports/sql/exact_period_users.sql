-- The counts that the merged daily sketches estimate.
WITH periods AS (
    SELECT email, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([strftime(created_on, '%Y-%m-%d'), strftime(created_on, '%Y-%m'), strftime(created_on, '%Y'), 'all'])
            AS period_label
    FROM ({{applications}})
    WHERE created_on IS NOT NULL
)
SELECT grain, period_label, count(*), count(DISTINCT email) FROM periods GROUP BY ALL
