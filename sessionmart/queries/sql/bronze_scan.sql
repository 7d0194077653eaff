WITH cells AS (
    SELECT 'raw_users' AS table_name, * FROM raw_users
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_loaded_at)))
    UNION ALL SELECT 'raw_studios', * FROM raw_studios
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_loaded_at)))
    UNION ALL SELECT 'raw_recordings', * FROM raw_recordings
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_loaded_at)))
    UNION ALL SELECT 'raw_participants', * FROM raw_participants
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_loaded_at)))
    UNION ALL SELECT 'raw_subscriptions', * FROM raw_subscriptions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (_loaded_at)))
)
SELECT
    table_name, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
