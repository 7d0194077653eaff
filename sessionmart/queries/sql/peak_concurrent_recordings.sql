WITH days AS (
    SELECT started_at, ended_at, unnest(range(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
    FROM fact_recording
    WHERE ended_at > started_at AND ended_at <= started_at + INTERVAL 24 HOUR
), instants AS (
    SELECT midnight, greatest(started_at, midnight) AS instant, count(*) AS starts FROM days GROUP BY ALL
), running AS (
    SELECT i.midnight, instant, starts, count(*) AS concurrent
    FROM instants i
    JOIN days d ON d.midnight = i.midnight AND started_at <= instant AND instant < ended_at
    GROUP BY ALL
)
SELECT
    midnight::DATE AS activity_date,
    sum(starts)::BIGINT AS running_sessions,
    max(concurrent) AS peak_concurrent,
    first(instant ORDER BY concurrent DESC, instant) AS peak_at
FROM running
GROUP BY ALL
