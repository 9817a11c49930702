-- Each known domain's actual count on the forecast days, beside the mean of its four weeks before them.
SELECT service_domain, day::DATE::VARCHAR AS application_date, count(*) FILTER (created_on::DATE = day) AS actual,
    count(*) FILTER (created_on >= '2025-05-04' AND created_on < '2025-06-01') / 28 AS naive
FROM (
    SELECT *, unnest(range(DATE '2025-06-01', DATE '2025-06-29', INTERVAL 1 DAY)) AS day FROM ({{applications}})
)
GROUP BY service_domain, day
HAVING min(created_on) < '2025-06-01'
