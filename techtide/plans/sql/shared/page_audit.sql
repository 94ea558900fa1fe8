-- page_audit: the outcome and the event counts of each feed page.
${page_events},
admitted AS (
    SELECT page_id, row_number() OVER (PARTITION BY id ORDER BY polled_at, receipt_id) AS nth
    FROM page_events
    WHERE ${is_admitted}
),
page_audit AS (
    SELECT page_id,
        CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status >= 400 THEN 'http_error'
            WHEN listed IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome,
        coalesce(len(listed), 0) AS listed,
        count(nth) AS admitted,
        count(*) FILTER (nth = 1) AS published
    FROM pages_read LEFT JOIN admitted USING (page_id)
    GROUP BY ALL
)
