SELECT
    raw_id, recording_id, user_id,
    $key(raw_id) AS participant_sk,
    $key(recording_id) AS recording_sk,
    md5($key_text(recording_id) || '-' || $key_text(user_id)) AS seat_sk,
    md5(user_id) AS user_sk,
    sha256($key_text(recording_id)) AS recording_sk_sha256
FROM raw_participants
