SELECT subscription_sk, user_sk, plan_type, mrr_usd_normalised
FROM stg_subscriptions
WHERE is_active AND plan_type <> 'free' AND mrr_usd_normalised <= 0
