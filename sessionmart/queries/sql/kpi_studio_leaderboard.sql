WITH usage AS (
    SELECT
        studio_sk, studio_nk, studio_name, owner_email, owner_name, owner_plan_tier, country_code,
        count(recording_sk) AS total_sessions,
        ifnull(sum(duration_minutes), 0) AS total_minutes,
        count(duration_minutes) AS timed,
        ifnull(sum(storage_mb), 0) AS megabytes,
        max(started_at) AS latest
    FROM dim_studio
    LEFT JOIN fact_recording USING (studio_sk)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (timed, megabytes, latest),
    $ratio(total_minutes, timed, 1) AS avg_session_minutes,
    megabytes AS total_storage_mb,
    $ratio(megabytes, 1024, 2) AS total_storage_gb,
    latest AS last_session_at,
    rank() OVER (ORDER BY total_sessions DESC)::INTEGER AS rank_by_sessions,
    rank() OVER (ORDER BY megabytes DESC)::INTEGER AS rank_by_storage
FROM usage
