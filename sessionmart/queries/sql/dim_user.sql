SELECT
    user_sk, user_nk, email, display_name, account.plan_type, plan_status, country_code,
    ifnull('Tier ' || list_position(['enterprise', 'business', 'pro', 'standard'], account.plan_type), 'Free')
        AS plan_tier,
    created_at, updated_at,
    terms.plan_type AS active_plan_type,
    mrr_usd_normalised AS current_mrr_usd,
    billing_cycle AS active_billing_cycle,
    $run_time() AS dwh_updated_at
FROM stg_users account
LEFT JOIN latest_active_subscription terms USING (user_sk)
