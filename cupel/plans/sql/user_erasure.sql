WITH applications AS ({{applications}}), stored AS (
    SELECT 'bronze' AS table_name, email FROM report_records
    UNION ALL SELECT 'silver', email FROM applications
    UNION ALL SELECT 'history', email FROM ({{application_history}})
), spellings AS (
    SELECT email, requested, translate(
        trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical
    FROM (SELECT email, false AS requested FROM stored UNION SELECT email, true FROM erasure_requests)
), erased_emails AS (
    SELECT email FROM spellings
    WHERE NOT requested AND canonical != '' AND canonical IN (SELECT canonical FROM spellings WHERE requested)
), gold_before AS (
    WITH silver AS (SELECT * FROM applications) SELECT * FROM ({{stacked_summaries}})
), gold_after AS (
    WITH silver AS (SELECT * FROM applications ANTI JOIN erased_emails USING (email))
    SELECT * FROM ({{stacked_summaries}})
)
SELECT table_name, NULL AS group_value, count(e.email) AS erased, count(*) - count(e.email) AS remaining,
    count(DISTINCT s.email) - count(DISTINCT e.email) AS unique_users,
    NULL AS unique_organizations, NULL AS service_domains_used
FROM stored s LEFT JOIN erased_emails e ON s.email = e.email GROUP BY table_name
UNION ALL
SELECT b.summary, b.group_value, b.total_applications - coalesce(a.total_applications, 0),
    coalesce(a.total_applications, 0), coalesce(a.unique_users, 0),
    coalesce(a.unique_organizations, 0 * b.unique_organizations),
    coalesce(a.service_domains_used, 0 * b.service_domains_used)
FROM gold_before b LEFT JOIN gold_after a ON a.summary = b.summary AND a.group_value IS NOT DISTINCT FROM b.group_value
