WITH spellings AS (
    SELECT email, count(*) AS applications,
        translate(trim(email, ' ' || chr(9) || chr(13) || chr(10) || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS canonical_email
    FROM ({{applications}})
    GROUP BY email
)
SELECT canonical_email, count(*) AS spellings, sum(applications)::BIGINT AS total_applications,
    first(email ORDER BY applications DESC, email) AS main_spelling
FROM spellings
WHERE canonical_email != ''
GROUP BY canonical_email
HAVING count(*) > 1
