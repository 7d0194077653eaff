SELECT
    user_sk, plan_tier, ifnull(a.sessions_30d, 0) AS sessions_30d,
    CASE
        WHEN a.sessions_30d >= 8 THEN 'Power User'
        WHEN a.sessions_30d >= 3 THEN 'Active'
        WHEN a.sessions_30d >= 1 THEN 'Casual'
        ELSE 'Dormant'
    END AS engagement_tier
FROM dim_user
LEFT JOIN user_activity_30d a ON host_user_sk = user_sk
