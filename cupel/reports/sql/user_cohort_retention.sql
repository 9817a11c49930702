WITH dated AS (
    SELECT email, created_on, min(created_on) OVER (PARTITION BY email) AS joined
    FROM ({{applications}})
    WHERE created_on IS NOT NULL AND email != ''
), cohorts AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month, count(DISTINCT email) AS cohort_users FROM dated GROUP BY 1
)
SELECT cohort_month, date_diff('month', joined, created_on)::INT AS months_since,
    count(DISTINCT email) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM dated JOIN cohorts ON cohort_month = strftime(joined, '%Y-%m')
GROUP BY cohort_month, months_since, cohort_users
