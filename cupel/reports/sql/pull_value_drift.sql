WITH shares AS (
    SELECT pull_date, field_name, value, count(*) / sum(count(*)) OVER (PARTITION BY pull_date, field_name) AS share
    FROM (SELECT pull_date, service_domain, usage_channel, org_name, state FROM ({{applications_per_pull}}))
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (service_domain, usage_channel, org_name, state))
    GROUP BY pull_date, field_name, value
), compared AS (
    SELECT calendar.pull_date, field_name, previous_pull, value,
        coalesce(sum(share) FILTER (shares.pull_date = previous_pull), 0) AS earlier,
        coalesce(sum(share) FILTER (shares.pull_date = calendar.pull_date), 0) AS later
    FROM ({{pull_calendar}}) AS calendar JOIN shares ON shares.pull_date IN (calendar.pull_date, previous_pull)
    WHERE previous_pull IS NOT NULL
    GROUP BY ALL
)
SELECT pull_date, field_name, previous_pull, count(*) FILTER (earlier = 0) AS new_values,
    count(*) FILTER (later = 0) AS lost_values, sum(abs(later - earlier)) / 2 AS shift
FROM compared
GROUP BY ALL
