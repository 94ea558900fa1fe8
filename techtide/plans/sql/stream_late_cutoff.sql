WITH ${stored_mentions},
delivered AS (
    SELECT *, ${instant(collected_at)} < TIMESTAMP '2026-03-09' AS before_restart FROM mentions
),
restart AS (
    SELECT max(event_time) - INTERVAL 2 MINUTE AS cut_off FROM delivered WHERE before_restart
)
SELECT window_start, keyword AS matched_keyword, count(*) AS event_count
FROM delivered, restart
WHERE before_restart OR cut_off IS NULL OR window_start + INTERVAL 1 MINUTE > cut_off
GROUP BY ALL
