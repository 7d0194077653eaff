SELECT
    plan_type, active_billing_cycle AS billing_cycle, plan_tier, country_code,
    count(*) AS paying_users,
    sum(current_mrr_usd) AS total_mrr_usd,
    $ratio(total_mrr_usd, paying_users, 2) AS arpu_usd,
    12 * total_mrr_usd AS arr_usd_estimate
FROM dim_user
WHERE plan_status = 'active' AND current_mrr_usd > 0
GROUP BY plan_type, active_billing_cycle, plan_tier, country_code
