WITH ${stored_mentions}
SELECT row_number() OVER (ORDER BY count(*) DESC, keyword DESC)::INT AS place, keyword,
    count(*) AS mentions
FROM mentions
GROUP BY keyword
QUALIFY place <= 10
