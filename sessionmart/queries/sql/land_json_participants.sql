SELECT
    fields[1] AS raw_id, fields[2] AS recording_id, fields[3] AS user_id, fields[4] AS guest_email, fields[5] AS role,
    fields[6] AS joined_at, fields[7] AS left_at, $run_time() AS _loaded_at, object_key AS _filename
FROM delivered_lines
WHERE feed = 'participants' AND fields IS NOT NULL
