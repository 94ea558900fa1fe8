WITH ${stored_mentions},
members AS (
    SELECT keyword, repo_name, min(event_day) AS cohort_day,
        count(*) OVER (PARTITION BY keyword, min(event_day)) AS cohort_repos
    FROM mentions
    GROUP BY keyword, repo_name
)
SELECT keyword, cohort_day, (event_day - cohort_day)::INT AS days_since,
    count(DISTINCT repo_name) AS active_repos, cohort_repos,
    active_repos / cohort_repos AS retention
FROM mentions JOIN members USING (keyword, repo_name)
GROUP BY keyword, cohort_day, event_day, cohort_repos
