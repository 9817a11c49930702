WITH silver AS ({{applications}})
SELECT * FROM ({{stacked_summaries}})
