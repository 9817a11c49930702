-- The landed lines that are one JSON object.
SELECT line_id, landed_at, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS record
FROM report_lines
WHERE record IS NOT NULL
