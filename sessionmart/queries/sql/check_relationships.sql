SELECT 'stg_studios' AS table_name, 'user_sk' AS column_name, studio_sk AS row_key, user_sk AS missing_value
FROM stg_studios WHERE user_sk NOT IN (SELECT user_sk FROM stg_users)
UNION ALL SELECT 'fact_recording', 'studio_sk', recording_sk, studio_sk
FROM fact_recording WHERE studio_sk NOT IN (SELECT studio_sk FROM dim_studio)
UNION ALL SELECT 'fact_recording', 'host_user_sk', recording_sk, host_user_sk
FROM fact_recording WHERE host_user_sk NOT IN (SELECT user_sk FROM dim_user)
UNION ALL SELECT 'fact_recording', 'date_key', recording_sk, date_key::VARCHAR
FROM fact_recording WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
