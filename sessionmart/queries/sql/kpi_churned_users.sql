SELECT
    user_sk, email, display_name, plan_tier, country_code,
    cancelled.plan_type AS churned_plan, mrr_usd_normalised AS lost_mrr_usd, end_date AS churn_date,
    cancellation_reason, ($today() - end_date)::INTEGER AS days_since_churn, lifetime_sessions, total_minutes_recorded
FROM recent_cancellations cancelled
JOIN kpi_user_engagement USING (user_sk)
