WITH columns AS (
    SELECT column_name, row_number() OVER ()::INT AS column_no,
        replace(lower(column_type), 'varchar', 'string') AS data_type
    FROM (DESCRIBE {{silver_applications}})
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ({{silver_applications}}))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_no, data_type,
    count(cells.column_name) AS row_count, row_count - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    CASE WHEN data_type = 'string' THEN count(*) FILTER (text = '') END AS empty_count,
    CASE WHEN data_type = 'string' THEN max(length(text))::INT END AS max_length
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, data_type
