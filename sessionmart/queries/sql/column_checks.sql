WITH declared (table_name, check_name, column_names) AS (
    VALUES
        ('stg_users', 'not_null', 'user_sk user_nk email plan_type plan_status created_at'),
        ('stg_users', 'unique', 'user_sk user_nk'),
        ('stg_users', 'accepted_values', 'plan_type plan_status'),
        ('stg_studios', 'not_null', 'studio_sk studio_nk user_sk'),
        ('stg_studios', 'unique', 'studio_sk studio_nk'),
        ('stg_studios', 'accepted_values', 'plan_type'),
        ('stg_studios', 'relationships', 'user_sk'),
        ('stg_recordings', 'not_null',
            'recording_sk recording_nk studio_sk host_user_sk recording_type status duration_seconds date_key'),
        ('stg_recordings', 'unique', 'recording_sk recording_nk'),
        ('stg_recordings', 'accepted_values', 'recording_type status'),
        ('stg_recordings', 'between', 'duration_seconds participant_count'),
        ('stg_participants', 'not_null', 'participant_sk recording_sk participant_role'),
        ('stg_participants', 'unique', 'participant_sk'),
        ('stg_participants', 'accepted_values', 'participant_role'),
        ('stg_participants', 'between', 'session_duration_seconds'),
        ('stg_subscriptions', 'not_null', 'subscription_sk user_sk is_active'),
        ('stg_subscriptions', 'unique', 'subscription_sk'),
        ('stg_subscriptions', 'accepted_values', 'plan_type billing_cycle'),
        ('stg_subscriptions', 'between', 'mrr_usd_normalised'),
        ('dim_user', 'not_null', 'user_sk user_nk email plan_type plan_tier plan_status'),
        ('dim_user', 'unique', 'user_sk user_nk'),
        ('dim_user', 'accepted_values', 'plan_type plan_tier plan_status'),
        ('dim_user', 'between', 'current_mrr_usd'),
        ('dim_studio', 'not_null', 'studio_sk studio_nk'),
        ('dim_studio', 'unique', 'studio_sk studio_nk'),
        ('fact_recording', 'not_null', 'recording_sk studio_sk host_user_sk date_key'),
        ('fact_recording', 'not_null', 'duration_seconds participant_count duration_bucket recording_type'),
        ('fact_recording', 'unique', 'recording_sk'),
        ('fact_recording', 'accepted_values', 'duration_bucket recording_type'),
        ('fact_recording', 'relationships', 'studio_sk host_user_sk date_key'),
        ('fact_recording', 'between', 'duration_seconds participant_count storage_mb'),
        ('kpi_monthly_recording_activity', 'not_null', 'year year_month recording_type'),
        ('kpi_monthly_recording_activity', 'between', 'total_sessions'),
        ('kpi_user_engagement', 'not_null', 'user_sk'),
        ('kpi_user_engagement', 'unique', 'user_sk'),
        ('kpi_mrr_summary', 'between', 'paying_users total_mrr_usd'),
        ('kpi_studio_leaderboard', 'not_null', 'studio_sk rank_by_sessions'),
        ('kpi_studio_leaderboard', 'unique', 'studio_sk')
), found AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM checked_cells WHERE cell[1] IS NULL
    UNION ALL SELECT table_name, column_name, 'unique' FROM checked_cells
    GROUP BY table_name, column_name, cell HAVING count(cell[1]) > 1
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT table_name, column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT table_name, column_name, 'between' FROM check_between
    UNION ALL SELECT table_name, column_name, 'between' FROM checked_cells
    WHERE table_name LIKE 'kpi%'
        AND try_cast(cell[1] AS DOUBLE) NOT BETWEEN 0 AND if(column_name = 'total_mrr_usd', 100000000, 10000000)
)
SELECT
    table_name, column_name, check_name,
    count(found.check_name) AS failures,
    if(count(found.check_name) = 0, 'pass', 'fail') AS status
FROM (SELECT table_name, unnest(string_split(column_names, ' ')) AS column_name, check_name FROM declared)
LEFT JOIN found USING (table_name, column_name, check_name)
GROUP BY ALL
