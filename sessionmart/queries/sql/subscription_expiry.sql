WITH later AS (
    SELECT
        user_sk,
        count(*) AS active,
        first(mrr_usd_normalised ORDER BY start_date DESC NULLS FIRST, subscription_nk DESC) AS mrr_after
    FROM stg_subscriptions
    WHERE is_active AND (end_date IS NULL OR end_date >= DATE '2026-08-01')
    GROUP BY ALL
)
SELECT
    user_sk, ifnull(active_subscriptions, 0) AS active_before, ifnull(active, 0) AS active_after,
    current_mrr_usd AS mrr_before, mrr_after
FROM dim_user
LEFT JOIN latest_active_subscription USING (user_sk)
LEFT JOIN later USING (user_sk)
