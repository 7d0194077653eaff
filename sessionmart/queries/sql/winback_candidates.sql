SELECT *, rank() OVER (PARTITION BY country_code ORDER BY lost_mrr_usd DESC) AS country_rank
FROM (
    SELECT
        user_sk, email, country_code, lifetime_sessions,
        count(*) AS cancelled_subscriptions,
        sum(lost_mrr_usd) AS lost_mrr_usd,
        max(churn_date) AS last_churn_date,
        first(cancellation_reason ORDER BY churn_date DESC, cancellation_reason) AS last_reason
    FROM kpi_churned_users
    WHERE lost_mrr_usd > 0 AND user_sk NOT IN (SELECT user_sk FROM stg_subscriptions WHERE is_active)
    GROUP BY ALL
)
