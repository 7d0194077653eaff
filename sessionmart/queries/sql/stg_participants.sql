SELECT
    $key(raw_id) AS participant_sk,
    raw_id AS participant_nk,
    $key(recording_id) AS recording_sk,
    md5(user_id) AS user_sk,
    nullif(lower(trim(r.guest_email, ' ')), '') AS guest_email,
    ifnull(lower(role), 'guest') AS participant_role,
    $time(r.joined_at) AS joined_at,
    $time(r.left_at) AS left_at,
    date_diff('second', date_trunc('second', $time(r.joined_at)), date_trunc('second', $time(r.left_at)))
        AS session_duration_seconds,
    _loaded_at AS bronze_loaded_at,
    $run_time() AS silver_loaded_at
FROM raw_participants r
QUALIFY raw_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY raw_id
    ORDER BY _loaded_at DESC, _filename DESC, recording_id DESC, user_id DESC, r.guest_email DESC, role DESC,
        r.joined_at DESC, r.left_at DESC
)
