WITH ${timeline_points},
views (view_name, ranking_size, timeline_size) AS (
    VALUES ('standard', 10, 1000), ('custom', 25, 100)
),
rankings (metric, panel) AS (
    VALUES ('top_ai_keywords', 'keywords'), ('top_ai_repos', 'repositories')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY score DESC, member_name DESC) AS place
    FROM stored_scores JOIN rankings USING (metric)
),
ages AS (
    SELECT entry_id, row_number() OVER (ORDER BY entry_id DESC) AS age FROM newest
)
SELECT view_name, panel, place::INT AS place, member_name AS label, score AS amount,
    CASE WHEN panel = 'repositories' THEN 'https://github.com/' || member_name END AS url,
    NULL::TIMESTAMP AS snapshot_time
FROM ranked JOIN views ON place <= ranking_size
UNION ALL
SELECT view_name, 'total', 1, '',
    (SELECT coalesce(sum(score), 0)::BIGINT FROM stored_scores
        WHERE metric = 'total_ai_events_detected'),
    NULL, NULL
FROM views
UNION ALL
SELECT view_name, 'timeline',
    row_number() OVER (PARTITION BY view_name ORDER BY snapshot_time, entry_id)::INT,
    '', ai_event_count, NULL, snapshot_time
FROM points JOIN ages USING (entry_id) JOIN views ON age <= timeline_size
