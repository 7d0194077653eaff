SELECT
    CASE
        WHEN subscription_nk NOT IN (SELECT subscription_nk FROM latest_active_subscription) THEN 'not_latest'
        WHEN user_nk IS NULL THEN 'unknown_user'
        WHEN plan_status <> 'active' THEN 'account_not_active'
        WHEN mrr_usd_normalised > 0 THEN 'counted'
        ELSE 'no_positive_price'
    END AS treatment,
    count(*) AS subscriptions,
    ifnull(sum(mrr_usd_normalised), 0) AS mrr_usd
FROM stg_subscriptions
LEFT JOIN stg_users USING (user_sk)
WHERE is_active
GROUP BY treatment
