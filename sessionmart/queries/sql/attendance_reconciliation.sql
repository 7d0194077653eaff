SELECT
    recording_sk,
    participant_count AS reported_count,
    count(participant_sk) AS bridge_count,
    count(participant_sk) FILTER (participant_role = 'host') AS host_count,
    count(participant_sk) FILTER (user_sk IS NULL) AS anonymous_count,
    CASE
        WHEN count(recording_nk) = 0 THEN 'no_recording'
        WHEN bridge_count = 0 THEN 'no_participants'
        WHEN reported_count IS NULL THEN 'not_reported'
        WHEN reported_count = bridge_count THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM fact_recording
FULL JOIN stg_participants USING (recording_sk)
GROUP BY recording_sk, participant_count
