SELECT
    year_month, recording_type, duration_bucket, host_plan_tier,
    count(*) AS total_sessions,
    count(DISTINCT host_user_sk) AS unique_hosts,
    ifnull(sum(duration_minutes), 0) AS total_minutes,
    ifnull(sum(storage_mb), 0) AS total_storage_mb
FROM (
    SELECT f.*, ifnull(year_month, 'unknown') AS year_month, ifnull(plan_tier, 'unknown') AS host_plan_tier
    FROM fact_recording f
    LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_user ON user_sk = host_user_sk
)
GROUP BY CUBE (year_month, recording_type, duration_bucket, host_plan_tier)
HAVING count(*) > 0
