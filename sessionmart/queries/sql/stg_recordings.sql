WITH completed AS (
    SELECT
        *,
        $time(started_at) AS began,
        $time(ended_at) AS finished,
        ifnull(try_cast($number(duration_seconds, 38, 0) AS BIGINT),
            date_diff('second', date_trunc('second', began), date_trunc('second', finished))) AS seconds
    FROM latest_per_key
    WHERE status = 'completed'
)
SELECT
    $key(raw_id) AS recording_sk,
    raw_id AS recording_nk,
    $key(studio_id) AS studio_sk,
    $key(host_user_id) AS host_user_sk,
    nullif(trim(session_title, ' '), '') AS session_title,
    began AS started_at,
    finished AS ended_at,
    seconds AS duration_seconds,
    $ratio(seconds::HUGEINT, 60, 2)::DECIMAL(20, 2) AS duration_minutes,
    try_cast($number(participant_count, 38, 0) AS BIGINT) AS participant_count,
    ifnull(lower(recording_type), 'unknown') AS recording_type,
    status,
    $number(storage_mb, 10, 2) AS storage_mb,
    strftime(began, '%Y%m%d')::INTEGER AS date_key,
    _loaded_at AS bronze_loaded_at,
    $run_time() AS silver_loaded_at
FROM completed
