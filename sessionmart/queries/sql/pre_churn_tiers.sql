SELECT
    subscription_sk, user_sk, end_date AS churn_date, mrr_usd_normalised AS lost_mrr_usd,
    count(recording_sk) AS sessions_before_churn,
    CASE
        WHEN count(recording_sk) >= 8 THEN 'Power User'
        WHEN count(recording_sk) >= 3 THEN 'Active'
        WHEN count(recording_sk) >= 1 THEN 'Casual'
        ELSE 'Dormant'
    END AS pre_churn_tier
FROM recent_cancellations
LEFT JOIN fact_recording ON host_user_sk = user_sk AND started_at::DATE BETWEEN end_date - 30 AND end_date
GROUP BY ALL
