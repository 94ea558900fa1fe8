WITH ${earliest_copies},
versions AS (
    SELECT event_id, count(*) AS copies, count(DISTINCT [text_content]) AS text_versions
    FROM event_records
    GROUP BY event_id
)
SELECT * FROM earliest JOIN versions USING (event_id)
