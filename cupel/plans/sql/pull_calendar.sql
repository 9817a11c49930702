-- Each pull with its number, its size and its neighbours.
SELECT pull_date, count(*) AS bronze_count, row_number() OVER days AS pull_no,
    lag(pull_date) OVER days AS previous_pull, lead(pull_date) OVER days AS next_pull
FROM report_snapshots
GROUP BY pull_date
WINDOW days AS (ORDER BY pull_date)
