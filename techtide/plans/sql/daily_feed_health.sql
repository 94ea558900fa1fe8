WITH ${page_audit},
novelty AS (
    SELECT page_id, bool_and(NOT EXISTS (
        FROM page_events AS earlier
        WHERE earlier.id = own.id
            AND (earlier.polled_at, earlier.page_id) < (own.polled_at, own.page_id)
    )) AS all_new
    FROM page_events AS own
    WHERE id <> ''
    GROUP BY page_id
)
SELECT ${utc(fetched_at)}::DATE AS poll_day, count(*) AS polls,
    count(*) FILTER (outcome <> 'ok') AS failed_polls,
    count(*) FILTER (all_new) AS polls_without_overlap,
    sum(published)::BIGINT AS published,
    min(rate_remaining) AS lowest_allowance
FROM feed_pages JOIN page_audit USING (page_id) LEFT JOIN novelty USING (page_id)
GROUP BY poll_day
