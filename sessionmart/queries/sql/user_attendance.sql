SELECT
    user_sk,
    count(DISTINCT recording_sk) AS recordings_attended,
    count(DISTINCT recording_sk) FILTER (participant_role = 'host') AS as_host,
    count(DISTINCT recording_sk) FILTER (participant_role = 'guest') AS as_guest,
    count(DISTINCT recording_sk) FILTER (participant_role = 'producer') AS as_producer,
    count(DISTINCT studio_sk) AS studios_visited,
    sum(if(session_duration_seconds BETWEEN 0 AND 86400, session_duration_seconds, 0))::BIGINT AS attended_seconds,
    max(joined_at) AS last_joined_at
FROM stg_users
LEFT JOIN attendances USING (user_sk)
GROUP BY ALL
