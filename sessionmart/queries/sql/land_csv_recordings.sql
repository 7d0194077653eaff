SELECT
    fields[1] AS raw_id, fields[2] AS studio_id, fields[3] AS host_user_id, fields[4] AS session_title,
    fields[5] AS started_at, fields[6] AS ended_at, fields[7] AS duration_seconds, fields[8] AS participant_count,
    fields[9] AS recording_type, fields[10] AS status, fields[11] AS storage_mb,
    $run_time() AS _loaded_at, object_key AS _filename
FROM delivered_lines
WHERE feed = 'recordings' AND fields IS NOT NULL
