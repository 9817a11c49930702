SELECT line_id, records.* EXCLUDE (line_id, landed_at),
    CASE WHEN records.landed_at IS NULL THEN line_text END AS corrupt_text
FROM report_lines LEFT JOIN ({{line_records}}) AS records USING (line_id)
WHERE regexp_matches(line_text, '[^ \t\r\n]')
