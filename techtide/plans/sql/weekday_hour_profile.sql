WITH ${stored_mentions}
SELECT week_day::INT AS week_day, hour_utc::INT AS hour_utc,
    count(DISTINCT usable.row_id) AS usable_events, count(DISTINCT mentions.row_id) AS ai_events,
    count(keyword) AS mentions, ai_events / nullif(usable_events, 0) AS ai_share
FROM (SELECT * FROM range(1, 8) AS days(week_day), range(24) AS hours(hour_utc))
    LEFT JOIN usable ON isodow(event_time) = week_day AND hour(event_time) = hour_utc
    LEFT JOIN mentions USING (row_id)
GROUP BY week_day, hour_utc
