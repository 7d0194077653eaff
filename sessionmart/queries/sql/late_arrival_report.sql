WITH versions AS (
    SELECT
        *,
        date_diff('second', date_trunc('second', happened_at), date_trunc('second', _loaded_at)) AS lag_seconds,
        EXISTS (
            SELECT 1 FROM bronze_loads other
            WHERE other.table_name = own.table_name AND other.raw_id = own.raw_id
                AND other._loaded_at < own._loaded_at AND other.happened_at > own.happened_at
        ) AS is_outdated
    FROM bronze_loads own
    WHERE raw_id IS NOT NULL AND happened_at IS NOT NULL
)
SELECT
    table_name, strftime(_loaded_at, '%Y-%m') AS load_month, count(*) AS row_count,
    count(*) FILTER (lag_seconds > 86400) AS late_rows, max(lag_seconds) AS max_lag_seconds,
    count(*) FILTER (is_outdated) AS outdated_rows
FROM versions
GROUP BY ALL
