-- The addresses on at least 0.4% of the records.
SELECT trim(email, ' ') AS trimmed, count(*), (SELECT count(*) FROM report_records) AS total
FROM report_records
WHERE trimmed != ''
GROUP BY trimmed
HAVING count(*) >= 0.004 * total
