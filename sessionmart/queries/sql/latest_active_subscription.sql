SELECT
    user_sk, subscription_nk, plan_type, billing_cycle, start_date, mrr_usd_normalised,
    count(*) OVER (PARTITION BY user_sk) AS active_subscriptions,
    ifnull(sum(mrr_usd_normalised) OVER (preferred ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)
        AS other_mrr_usd
FROM stg_subscriptions
WHERE is_active
WINDOW preferred AS (PARTITION BY user_sk ORDER BY start_date DESC NULLS FIRST, subscription_nk DESC)
QUALIFY row_number() OVER preferred = 1
