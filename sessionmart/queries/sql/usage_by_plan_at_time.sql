SELECT
    strftime(started_at, '%Y-%m') AS year_month,
    past.plan_type AS plan_then,
    account.plan_type AS plan_now,
    count(*) AS total_sessions,
    ifnull(sum(duration_minutes), 0) AS total_minutes,
    ifnull(sum(storage_mb), 0) AS total_storage_mb
FROM fact_recording
LEFT JOIN user_plan_history past
    ON past.user_sk = host_user_sk AND valid_from <= started_at AND started_at < ifnull(valid_to, 'infinity')
LEFT JOIN stg_users account ON account.user_sk = host_user_sk
GROUP BY ALL
