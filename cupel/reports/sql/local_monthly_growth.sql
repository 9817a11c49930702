WITH months AS (
    SELECT service_domain, date_trunc('month', created_on + INTERVAL 330 MINUTE) AS month,
        count(*) AS total_applications, count(DISTINCT email) AS unique_users
    FROM ({{applications}})
    WHERE created_on IS NOT NULL
    GROUP BY ALL
)
SELECT this.service_domain, strftime(this.month, '%Y-%m') AS local_month, this.total_applications, this.unique_users,
    coalesce(earlier.total_applications, 0) AS previous_applications,
    (this.total_applications - earlier.total_applications) / earlier.total_applications AS growth
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.service_domain IS NOT DISTINCT FROM this.service_domain AND earlier.month + INTERVAL 1 MONTH = this.month
