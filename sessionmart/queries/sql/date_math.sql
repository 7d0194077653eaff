SELECT
    recording_sk,
    date_diff('second', date_trunc('second', started_at), date_trunc('second', ended_at)) AS elapsed_seconds,
    duration_seconds = elapsed_seconds AS duration_agrees,
    date_key,
    ($today() - started_at::DATE)::INTEGER AS days_since_start,
    days_since_start BETWEEN 0 AND 90 AS in_last_90_days
FROM fact_recording
