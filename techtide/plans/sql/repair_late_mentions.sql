WITH ${topic_mentions},
progress AS (
    SELECT appended_at::DATE AS batch_day, max(max(event_time)) OVER (
        ORDER BY appended_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_before
    FROM mentions
    GROUP BY appended_at::DATE
),
judged AS (
    SELECT *, coalesce(window_start + INTERVAL 3 MINUTE <= latest_before, false) AS is_late
    FROM mentions JOIN progress ON batch_day = appended_at::DATE
)
SELECT event_day, keyword,
    count(*) FILTER (NOT is_late) AS live_count,
    count(*) FILTER (is_late) AS recovered,
    count(DISTINCT window_start) FILTER (is_late) AS repaired_windows,
    count(*) AS final_count
FROM judged
GROUP BY ALL
