SELECT
    * EXCLUDE (silver_loaded_at, gold_loaded_at),
    if(recording_sk IN (SELECT recording_sk FROM fact_recording_until_20260101), 'matched', 'inserted') AS outcome
FROM fact_recording
UNION ALL
SELECT * EXCLUDE (silver_loaded_at, gold_loaded_at), 'stale'
FROM fact_recording_until_20260101
ANTI JOIN fact_recording USING (recording_sk)
