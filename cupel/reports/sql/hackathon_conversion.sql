WITH objects AS (
    SELECT email, created_on,
        CASE WHEN try(json_type(hackathon_details)) = 'OBJECT' THEN hackathon_details END AS details,
        list_reverse(json_extract(details, '$.*'))[list_position(list_reverse(json_keys(details)), 'name')] AS name
    FROM ({{applications}})
    WHERE created_on IS NOT NULL AND email != ''
), dated AS (
    SELECT email, created_on, CASE WHEN json_type(name) = 'VARCHAR' THEN nullif(name ->> '$', '') END AS hackathon
    FROM objects
), entrants AS (
    SELECT hackathon, email, count(*) AS applications, min(created_on) AS entered
    FROM dated WHERE hackathon IS NOT NULL GROUP BY hackathon, email
), followed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dated WHERE dated.hackathon IS NULL AND dated.email = entrants.email AND created_on > entered
    ) AS came_back
    FROM entrants
)
SELECT hackathon, sum(applications)::BIGINT AS total_applications, count(*) AS participants,
    count(*) FILTER (came_back) AS converted, converted / participants AS conversion_rate
FROM followed
GROUP BY hackathon
