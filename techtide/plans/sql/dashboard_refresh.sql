WITH ${timeline_points},
ranked AS (
    SELECT metric, member_name, member_name || '=' || score AS shown,
        row_number() OVER (PARTITION BY metric ORDER BY score DESC, member_name DESC) AS place
    FROM stored_scores
    QUALIFY place <= 10
),
latest AS (
    SELECT * FROM points ORDER BY snapshot_time DESC, entry_id DESC LIMIT 1
),
figures AS (
    SELECT
        (SELECT coalesce(sum(score), 0)::BIGINT FROM stored_scores
            WHERE metric = 'total_ai_events_detected') AS total_events,
        (SELECT coalesce(string_agg(shown, ',' ORDER BY place), '') FROM ranked
            WHERE metric = 'top_ai_keywords') AS top_keywords,
        (SELECT coalesce(string_agg(shown, ',' ORDER BY place), '') FROM ranked
            WHERE metric = 'top_ai_repos') AS top_repositories,
        (SELECT coalesce(max(member_name), '-') FROM ranked
            WHERE metric = 'top_ai_keywords' AND place = 1) AS top_technology,
        (SELECT count(*) FROM points) AS timeline_points,
        (SELECT coalesce(max(ai_event_count), 0) FROM latest) AS latest_count,
        (SELECT '+' || ai_event_count || ' events' FROM latest
            WHERE ai_event_count > 0) AS latest_label,
        (SELECT coalesce(strftime(max(snapshot_time), '%Y-%m-%d %H:%M:%S UTC'), '-')
            FROM latest) AS last_update
)
SELECT *,
    total_events = 0 AND top_keywords = '' AND top_repositories = '' AND timeline_points = 0
        AS is_empty
FROM figures
