SELECT 'stg_users' AS table_name, 'email' AS column_name, user_sk AS row_key FROM stg_users WHERE email IS NULL
UNION ALL SELECT 'stg_users', 'created_at', user_sk FROM stg_users WHERE created_at IS NULL
UNION ALL SELECT 'stg_recordings', 'duration_seconds', recording_sk FROM stg_recordings WHERE duration_seconds IS NULL
UNION ALL SELECT 'stg_recordings', 'date_key', recording_sk FROM stg_recordings WHERE date_key IS NULL
UNION ALL SELECT 'dim_user', 'email', user_sk FROM dim_user WHERE email IS NULL
UNION ALL SELECT 'fact_recording', 'date_key', recording_sk FROM fact_recording WHERE date_key IS NULL
UNION ALL SELECT 'fact_recording', 'duration_seconds', recording_sk FROM fact_recording WHERE duration_seconds IS NULL
UNION ALL SELECT 'fact_recording', 'participant_count', recording_sk FROM fact_recording WHERE participant_count IS NULL
