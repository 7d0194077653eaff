WITH months AS (
    SELECT
        year, month_num, month_name, year_month, recording_type,
        count(*) AS total_sessions,
        count(DISTINCT host_user_sk) AS unique_hosts,
        count(DISTINCT studio_sk) AS active_studios,
        sum(participant_count)::DECIMAL(38, 0) AS total_participants,
        sum(duration_minutes) AS minutes,
        count(duration_minutes) AS timed,
        quantile_disc(duration_minutes, 0.5) - quantile_disc(-duration_minutes, 0.5) AS middle_two,
        sum(storage_mb) AS megabytes
    FROM fact_recording
    JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (minutes, timed, middle_two, megabytes),
    $ratio(minutes, timed, 1) AS avg_duration_minutes,
    $ratio(middle_two, 2, 1) AS median_duration_minutes,
    megabytes AS total_storage_mb,
    $ratio(megabytes, 1024, 2) AS total_storage_gb
FROM months
