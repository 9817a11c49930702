WITH calendar AS ({{pull_calendar}}), sightings AS (
    SELECT *, {'api_key_name': api_key_name, 'email': email, 'application_name': application_name} AS key
    FROM ({{applications_per_pull}}) JOIN calendar USING (pull_date)
), compared AS (
    SELECT coalesce(later.pull_date, earlier.next_pull) AS pull_date, coalesce(later.key, earlier.key) AS key,
        CASE WHEN earlier.seq IS NULL THEN 'added' WHEN later.seq IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        concat_ws(',',
            CASE WHEN later.org_name IS DISTINCT FROM earlier.org_name THEN 'org_name' END,
            CASE WHEN later.service_domain IS DISTINCT FROM earlier.service_domain THEN 'service_domain' END,
            CASE WHEN later.state IS DISTINCT FROM earlier.state THEN 'state' END,
            CASE WHEN later.usage_channel IS DISTINCT FROM earlier.usage_channel THEN 'usage_channel' END
        ) AS differing
    FROM sightings AS later
    FULL JOIN sightings AS earlier ON later.pull_date = earlier.next_pull AND later.key IS NOT DISTINCT FROM earlier.key
)
SELECT pull_date, unnest(key), previous_pull, change_type,
    CASE WHEN change_type = 'changed' THEN differing END AS changed_fields
FROM compared JOIN calendar USING (pull_date)
WHERE previous_pull IS NOT NULL AND (change_type != 'changed' OR differing != '')
