SELECT
    * EXCLUDE (silver_loaded_at),
    CASE
        WHEN bronze_loaded_at < DATE '2026-01-01' THEN 'kept'
        WHEN participant_sk IN (SELECT participant_sk FROM stg_participants_until_20260101) THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM stg_participants
