WITH RECURSIVE pulls AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pull_date) AS pull_no FROM ({{daily_job_consecutive_runs}})
), judged (pull_no, outcome, serving_pull, baseline) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::DATE, 0::BIGINT
    UNION ALL
    SELECT pulls.pull_no,
        CASE WHEN NOT passed THEN 'failed_validation' WHEN silver_count * 5 < baseline * 4 THEN 'shrunk'
            ELSE 'published' END AS verdict,
        CASE WHEN verdict = 'published' THEN pull_date ELSE serving_pull END,
        CASE WHEN verdict = 'published' THEN silver_count ELSE baseline END
    FROM judged JOIN pulls ON pulls.pull_no = judged.pull_no + 1
)
SELECT pull_date, bronze_count, silver_count, outcome, serving_pull FROM pulls JOIN judged USING (pull_no)
