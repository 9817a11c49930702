-- The records of the object lines: bronze without its load time.
WITH landed AS ({{object_lines}})
SELECT * FROM ({{report_fields}})
