WITH people AS (
    SELECT country_code, count(*) AS users, sum(lifetime_sessions) AS sessions FROM kpi_user_engagement GROUP BY ALL
), places AS (
    SELECT country_code, count(*) AS studios, min(rank_by_sessions) AS best FROM kpi_studio_leaderboard GROUP BY ALL
), revenue AS (
    SELECT country_code, sum(paying_users) AS payers, sum(total_mrr_usd) AS mrr FROM kpi_mrr_summary GROUP BY ALL
), churn AS (
    SELECT country_code, count(*) AS ended, sum(lost_mrr_usd) AS lost FROM kpi_churned_users GROUP BY ALL
)
SELECT
    c.country_code,
    ifnull(users, 0) AS users,
    ifnull(sessions, 0)::BIGINT AS hosted_sessions,
    ifnull(studios, 0) AS studios,
    best AS best_studio_rank,
    ifnull(payers, 0)::BIGINT AS paying_users,
    ifnull(mrr, 0) AS total_mrr_usd,
    ifnull(ended, 0) AS churned_subscriptions,
    ifnull(lost, 0) AS lost_mrr_usd
FROM (SELECT country_code FROM people UNION SELECT country_code FROM places) c
LEFT JOIN people ON people.country_code IS NOT DISTINCT FROM c.country_code
LEFT JOIN places ON places.country_code IS NOT DISTINCT FROM c.country_code
LEFT JOIN revenue ON revenue.country_code IS NOT DISTINCT FROM c.country_code
LEFT JOIN churn ON churn.country_code IS NOT DISTINCT FROM c.country_code
