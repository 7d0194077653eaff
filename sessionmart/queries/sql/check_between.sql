SELECT
    'stg_recordings' AS table_name, 'duration_seconds' AS column_name, recording_sk AS row_key,
    duration_seconds::DECIMAL(38, 2) AS bad_value
FROM stg_recordings WHERE duration_seconds NOT BETWEEN 0 AND 86400
UNION ALL SELECT 'stg_recordings', 'participant_count', recording_sk, participant_count
FROM stg_recordings WHERE participant_count NOT BETWEEN 1 AND 500
UNION ALL SELECT 'fact_recording', 'duration_seconds', recording_sk, duration_seconds
FROM fact_recording WHERE duration_seconds NOT BETWEEN 0 AND 86400
UNION ALL SELECT 'fact_recording', 'participant_count', recording_sk, participant_count
FROM fact_recording WHERE participant_count NOT BETWEEN 1 AND 500
UNION ALL SELECT 'fact_recording', 'storage_mb', recording_sk, storage_mb
FROM fact_recording WHERE storage_mb NOT BETWEEN 0 AND 1000000
UNION ALL SELECT 'stg_participants', 'session_duration_seconds', participant_sk, session_duration_seconds
FROM stg_participants WHERE session_duration_seconds NOT BETWEEN 0 AND 86400
UNION ALL SELECT 'stg_subscriptions', 'mrr_usd_normalised', subscription_sk, mrr_usd_normalised
FROM stg_subscriptions WHERE mrr_usd_normalised NOT BETWEEN 0 AND 100000
UNION ALL SELECT 'dim_user', 'current_mrr_usd', user_sk, current_mrr_usd
FROM dim_user WHERE current_mrr_usd NOT BETWEEN 0 AND 100000
