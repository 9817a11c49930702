SELECT calendar.pull_date, created_on::DATE::VARCHAR AS application_date, previous_pull,
    count(*) FILTER (applications.pull_date = previous_pull) AS old_total,
    count(*) FILTER (applications.pull_date = calendar.pull_date) AS new_total
FROM ({{pull_calendar}}) AS calendar
JOIN ({{applications_per_pull}}) AS applications ON applications.pull_date IN (calendar.pull_date, previous_pull)
WHERE created_on::DATE < previous_pull
GROUP BY ALL
HAVING old_total != new_total
