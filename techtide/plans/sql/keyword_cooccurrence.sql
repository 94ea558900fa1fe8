WITH ${stored_mentions},
counted AS (
    SELECT row_id, keyword, count(*) OVER (PARTITION BY keyword) AS events FROM mentions
),
pairs AS (
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together,
        a.events AS events_a, b.events AS events_b
    FROM counted AS a JOIN counted AS b USING (row_id)
    WHERE a.keyword < b.keyword
    GROUP BY ALL
)
SELECT *, together * (SELECT count(*) FROM usable) / (events_a * events_b) AS lift FROM pairs
