SELECT usage_channel, count(*) AS total_applications, count(DISTINCT email) AS unique_users
FROM ({{applications}})
GROUP BY usage_channel
