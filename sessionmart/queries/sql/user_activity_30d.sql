SELECT
    host_user_sk,
    count(*) FILTER (started_at::DATE BETWEEN $today() - 30 AND $today()) AS sessions_30d,
    ifnull(sum(duration_minutes) FILTER (started_at::DATE BETWEEN $today() - 30 AND $today()), 0) AS minutes_30d
FROM fact_recording
GROUP BY ALL
