SELECT *, count(*) OVER (PARTITION BY raw_id) AS version_count
FROM raw_recordings
QUALIFY raw_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY raw_id
    ORDER BY $time(ended_at) DESC, _loaded_at DESC, _filename DESC, studio_id DESC, host_user_id DESC,
        session_title DESC, started_at DESC, ended_at DESC, duration_seconds DESC, participant_count DESC,
        recording_type DESC, status DESC, storage_mb DESC
)
