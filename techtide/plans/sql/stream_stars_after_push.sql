WITH ${stored_mentions},
stars AS (
    SELECT DISTINCT event_id, repo_name, event_time AS star_time
    FROM usable WHERE event_type = 'WatchEvent'
),
pushes AS (
    SELECT DISTINCT row_id, repo_name, event_time FROM mentions WHERE event_type = 'PushEvent'
)
SELECT stars.*, count(*) AS pushes, max(event_time) AS last_push_time
FROM stars JOIN pushes USING (repo_name)
WHERE event_time BETWEEN star_time - INTERVAL 10 MINUTE AND star_time
GROUP BY ALL
