SELECT *
FROM stg_subscriptions
SEMI JOIN dim_user USING (user_sk)
WHERE NOT is_active AND $today() - end_date <= 90 AND cancellation_reason IS NOT NULL
