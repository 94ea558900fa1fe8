WITH ${stored_mentions},
favourites AS (
    SELECT repo_name, keyword AS top_keyword FROM mentions GROUP BY repo_name, keyword
    QUALIFY 1 = row_number() OVER (PARTITION BY repo_name ORDER BY count(*) DESC, keyword DESC)
),
activity AS (
    SELECT repo_name, count(*) AS usable_events FROM usable GROUP BY repo_name
)
SELECT repo_name, row_number() OVER (ORDER BY count(*) DESC, repo_name DESC) AS place,
    usable_events, count(DISTINCT row_id) AS ai_events, count(*) AS mentions,
    count(DISTINCT keyword)::INT AS keywords, top_keyword,
    split_part(repo_name, '/', 1) AS owner_name,
    sum(count(*)) OVER (PARTITION BY owner_name)::BIGINT AS owner_mentions
FROM mentions JOIN favourites USING (repo_name) JOIN activity USING (repo_name)
GROUP BY repo_name, usable_events, top_keyword
