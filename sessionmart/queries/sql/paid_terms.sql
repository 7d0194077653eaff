SELECT user_sk, plan_type, mrr_usd_normalised AS mrr, start_date, ifnull(end_date, DATE '9999-12-31') AS last_day
FROM stg_subscriptions
SEMI JOIN stg_users USING (user_sk)
WHERE mrr_usd_normalised > 0 AND start_date IS NOT NULL AND (end_date IS NOT NULL OR is_active)
