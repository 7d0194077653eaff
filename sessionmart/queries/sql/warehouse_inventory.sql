SELECT
    table_name,
    if(table_name LIKE 'stg%', 'silver', 'gold') AS layer,
    if(table_name LIKE 'kpi%', 'view', 'table') AS kind,
    row_count,
    control_total
FROM (
    SELECT 'stg_users' AS table_name, count(*) AS row_count, NULL AS control_total FROM stg_users
    UNION ALL SELECT 'stg_studios', count(*), NULL FROM stg_studios
    UNION ALL SELECT 'stg_recordings', count(*), ifnull(sum(storage_mb), 0) FROM stg_recordings
    UNION ALL SELECT 'stg_participants', count(*), NULL FROM stg_participants
    UNION ALL SELECT 'stg_subscriptions', count(*), ifnull(sum(mrr_usd_normalised), 0) FROM stg_subscriptions
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_user', count(*), ifnull(sum(current_mrr_usd), 0) FROM dim_user
    UNION ALL SELECT 'dim_studio', count(*), NULL FROM dim_studio
    UNION ALL SELECT 'fact_recording', count(*), ifnull(sum(storage_mb), 0) FROM fact_recording
    UNION ALL SELECT 'kpi_monthly_recording_activity', count(*), NULL FROM kpi_monthly_recording_activity
    UNION ALL SELECT 'kpi_user_engagement', count(*), NULL FROM kpi_user_engagement
    UNION ALL SELECT 'kpi_mrr_summary', count(*), ifnull(sum(total_mrr_usd), 0) FROM kpi_mrr_summary
    UNION ALL SELECT 'kpi_churned_users', count(*), ifnull(sum(lost_mrr_usd), 0) FROM kpi_churned_users
    UNION ALL SELECT 'kpi_studio_leaderboard', count(*), NULL FROM kpi_studio_leaderboard
)
