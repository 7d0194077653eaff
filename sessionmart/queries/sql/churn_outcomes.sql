SELECT
    user_sk,
    sum(mrr) AS mrr_usd,
    user_sk NOT IN (SELECT user_sk FROM paid_terms WHERE DATE '2026-06-30' BETWEEN start_date AND last_day) AS churned
FROM paid_terms
WHERE DATE '2026-04-01' BETWEEN start_date AND last_day
GROUP BY user_sk
