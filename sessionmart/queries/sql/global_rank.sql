SELECT
    recording_sk, storage_mb, duration_seconds,
    rank() OVER (ORDER BY ifnull(storage_mb, 0) DESC) AS rank_by_storage,
    rank() OVER (ORDER BY ifnull(duration_seconds, 0) DESC) AS rank_by_duration
FROM fact_recording
