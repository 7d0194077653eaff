SELECT
    recording_sk, studio_sk, host_user_sk, date_key, recording_nk, session_title, recording_type, status,
    duration_seconds, duration_minutes, participant_count, storage_mb,
    if(duration_seconds >= 3600, 'long', if(duration_seconds >= 600, 'medium', 'short')) AS duration_bucket,
    started_at, ended_at, silver_loaded_at, $run_time() AS gold_loaded_at
FROM stg_recordings
