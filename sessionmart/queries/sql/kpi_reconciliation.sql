SELECT kpi_name, (SELECT count(*) FROM fact_recording) AS fact_sessions, * EXCLUDE (kpi_name)
FROM (
    SELECT
        'kpi_monthly_recording_activity' AS kpi_name,
        (SELECT ifnull(sum(total_sessions), 0)::BIGINT FROM kpi_monthly_recording_activity) AS kpi_sessions,
        count(*) AS lost_sessions,
        ifnull(sum(storage_mb), 0) AS lost_storage_mb
    FROM fact_recording ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT
        'kpi_user_engagement', (SELECT ifnull(sum(lifetime_sessions), 0)::BIGINT FROM kpi_user_engagement),
        count(*), ifnull(sum(storage_mb), 0)
    FROM fact_recording ANTI JOIN dim_user ON user_sk = host_user_sk
    UNION ALL SELECT
        'kpi_studio_leaderboard', (SELECT ifnull(sum(total_sessions), 0)::BIGINT FROM kpi_studio_leaderboard),
        count(*), ifnull(sum(storage_mb), 0)
    FROM fact_recording ANTI JOIN dim_studio USING (studio_sk)
)
