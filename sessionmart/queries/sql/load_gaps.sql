SELECT
    table_name, gap_start, gap_end,
    floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds,
    if(gap_start + to_hours(error_after_hours) < gap_end, 'error', 'warn') AS severity
FROM (
    SELECT
        table_name,
        lag(_loaded_at) OVER (PARTITION BY table_name ORDER BY _loaded_at) AS gap_start,
        _loaded_at AS gap_end
    FROM bronze_loads
)
JOIN freshness_limits USING (table_name)
WHERE gap_start + to_hours(warn_after_hours) < gap_end
