SELECT
    table_name,
    max(_loaded_at) AS newest_loaded_at,
    floor(epoch($run_time() - max(_loaded_at)))::BIGINT AS age_seconds,
    warn_after_hours,
    error_after_hours,
    CASE
        WHEN max(_loaded_at) IS NULL OR max(_loaded_at) + to_hours(error_after_hours) < $run_time() THEN 'error'
        WHEN max(_loaded_at) + to_hours(warn_after_hours) < $run_time() THEN 'warn'
        ELSE 'pass'
    END AS status
FROM freshness_limits
LEFT JOIN bronze_loads USING (table_name)
GROUP BY table_name, warn_after_hours, error_after_hours
