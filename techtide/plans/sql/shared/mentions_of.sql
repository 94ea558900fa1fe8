-- usable: the events that can be searched. mentions: one row per event and keyword in it.
timed AS (
    SELECT *, ${instant(created_at)} AS event_time FROM $1
),
usable AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS row_id,
        date_trunc('minute', event_time) AS window_start,
        event_time::DATE AS event_day,
        ${clean_text(text_content)} || ' ' || ${clean_name(repo_name)} AS search_text
    FROM timed
    WHERE event_id IS NOT NULL AND repo_name IS NOT NULL AND text_content IS NOT NULL
        AND event_time IS NOT NULL
),
mentions AS MATERIALIZED (
    SELECT usable.*, keyword FROM usable JOIN vocabulary ON contains(search_text, keyword)
)
