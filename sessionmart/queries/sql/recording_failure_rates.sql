WITH outcomes AS (
    SELECT
        strftime($time(started_at), '%Y-%m') AS year_month,
        ifnull(lower(recording_type), 'unknown') AS recording_type,
        count(*) AS total_sessions,
        count(*) FILTER (status = 'completed') AS completed,
        count(*) FILTER (status = 'failed') AS failed,
        count(*) FILTER (status = 'in_progress') AS in_progress,
        count(*) FILTER (ifnull(status, '') NOT IN ('completed', 'failed', 'in_progress')) AS other_status,
        count(*) FILTER (status IN ('completed', 'failed')) AS finished
    FROM latest_per_key
    GROUP BY ALL
)
SELECT * EXCLUDE (finished), $ratio(failed, finished, 4)::DECIMAL(5, 4) AS failure_rate FROM outcomes
