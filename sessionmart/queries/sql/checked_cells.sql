-- Every value of every checked relation as text, with the key of its row.
UNPIVOT (
    SELECT 'stg_users' AS table_name, user_sk AS row_key, [COLUMNS(*)::VARCHAR] FROM stg_users
    UNION ALL BY NAME SELECT 'stg_studios' AS table_name, studio_sk AS row_key, [COLUMNS(*)::VARCHAR] FROM stg_studios
    UNION ALL BY NAME SELECT 'stg_recordings' AS table_name, recording_sk AS row_key, [COLUMNS(*)::VARCHAR]
    FROM stg_recordings
    UNION ALL BY NAME SELECT 'stg_participants' AS table_name, participant_sk AS row_key, [COLUMNS(*)::VARCHAR]
    FROM stg_participants
    UNION ALL BY NAME SELECT 'stg_subscriptions' AS table_name, subscription_sk AS row_key, [COLUMNS(*)::VARCHAR]
    FROM stg_subscriptions
    UNION ALL BY NAME SELECT 'dim_user' AS table_name, user_sk AS row_key, [COLUMNS(*)::VARCHAR] FROM dim_user
    UNION ALL BY NAME SELECT 'dim_studio' AS table_name, studio_sk AS row_key, [COLUMNS(*)::VARCHAR] FROM dim_studio
    UNION ALL BY NAME SELECT 'fact_recording' AS table_name, recording_sk AS row_key, [COLUMNS(*)::VARCHAR]
    FROM fact_recording
    UNION ALL BY NAME SELECT 'kpi_monthly_recording_activity' AS table_name, [COLUMNS(*)::VARCHAR]
    FROM kpi_monthly_recording_activity
    UNION ALL BY NAME SELECT 'kpi_user_engagement' AS table_name, [COLUMNS(*)::VARCHAR] FROM kpi_user_engagement
    UNION ALL BY NAME SELECT 'kpi_mrr_summary' AS table_name, [COLUMNS(*)::VARCHAR] FROM kpi_mrr_summary
    UNION ALL BY NAME SELECT 'kpi_studio_leaderboard' AS table_name, [COLUMNS(*)::VARCHAR] FROM kpi_studio_leaderboard
) ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME column_name VALUE cell
