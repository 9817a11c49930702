-- Within a run of successive pulls, the pull's number minus the sighting's number stays the same.
WITH sightings AS (
    SELECT *, pull_no - row_number() OVER (
        PARTITION BY api_key_name, email, application_name, service_domain, usage_channel, org_name, state
        ORDER BY pull_no) AS run
    FROM ({{applications_per_pull}}) JOIN ({{pull_calendar}}) USING (pull_date)
)
SELECT api_key_name, email, application_name,
    row_number() OVER (PARTITION BY api_key_name, email, application_name ORDER BY min(pull_date))::INT AS version_no,
    service_domain, usage_channel, org_name, state,
    min(pull_date) AS valid_from, last(next_pull ORDER BY pull_date) AS valid_to
FROM sightings
GROUP BY api_key_name, email, application_name, service_domain, usage_channel, org_name, state, run
