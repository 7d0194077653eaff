WITH months AS (
    SELECT unnest(range(date_trunc('month', min(start_date)), date_trunc('month', $today()), INTERVAL 1 MONTH))::DATE
        AS first_day
    FROM stg_subscriptions
    SEMI JOIN stg_users USING (user_sk)
    WHERE mrr_usd_normalised > 0
), balances AS (
    SELECT
        first_day, user_sk,
        ifnull(sum(mrr) FILTER (first_day - 1 BETWEEN start_date AND last_day), 0) AS was,
        ifnull(sum(mrr) FILTER (last_day(first_day) BETWEEN start_date AND last_day), 0) AS now
    FROM months
    LEFT JOIN paid_terms ON start_date <= last_day(first_day)
    GROUP BY ALL
)
SELECT
    strftime(first_day, '%Y-%m') AS year_month,
    sum(was) AS opening_mrr,
    sum(if(was = 0, now, 0)) AS new_mrr,
    sum(if(was > 0 AND now > was, now - was, 0)) AS expansion_mrr,
    sum(if(now > 0 AND now < was, was - now, 0)) AS contraction_mrr,
    sum(if(now = 0, was, 0)) AS churned_mrr,
    sum(now) AS closing_mrr,
    count(*) FILTER (now > 0) AS paying_users,
    count(*) FILTER (was > 0 AND now = 0) AS churned_users
FROM balances
GROUP BY ALL
