WITH usable AS (
    SELECT *, (duration_minutes * participant_count)::DOUBLE AS participant_minutes
    FROM fact_recording
    WHERE duration_seconds BETWEEN 1 AND 86400 AND participant_count BETWEEN 1 AND 500
), rates AS (
    SELECT recording_type, count(*) AS fitted_on, median(storage_mb::DOUBLE / participant_minutes) AS rate
    FROM usable
    WHERE storage_mb BETWEEN 0 AND 1000000
    GROUP BY ALL
)
SELECT
    recording_sk, recording_type, ifnull(fitted_on, 0) AS training_rows, rate AS mb_per_participant_minute,
    rate * participant_minutes AS estimated_storage_mb
FROM usable
LEFT JOIN rates USING (recording_type)
WHERE storage_mb IS NULL
