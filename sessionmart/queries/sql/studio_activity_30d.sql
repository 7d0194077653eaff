SELECT
    board.studio_sk, studio_name, total_sessions, rank_by_sessions,
    count(recording_sk) AS sessions_30d,
    ifnull(sum(duration_minutes), 0) AS minutes_30d
FROM kpi_studio_leaderboard board
LEFT JOIN fact_recording f ON f.studio_sk = board.studio_sk AND started_at::DATE BETWEEN $today() - 30 AND $today()
GROUP BY ALL
