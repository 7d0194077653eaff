SELECT
    raw_id,
    $time(r.started_at) AS started_at,
    $time(r.ended_at) AS ended_at,
    $time(r.started_at)::DATE AS start_date,
    try_cast($number(r.duration_seconds, 38, 0) AS BIGINT) AS duration_seconds,
    try_cast($number(r.participant_count, 38, 0) AS BIGINT) AS participant_count,
    $number(r.storage_mb, 10, 2) AS storage_mb
FROM raw_recordings r
