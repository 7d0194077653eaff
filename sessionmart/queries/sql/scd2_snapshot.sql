WITH seen AS (
    SELECT 1 AS taken, * FROM stg_users_until_20260101
    UNION ALL SELECT 2, * FROM stg_users_until_20260601
    UNION ALL SELECT 3, * FROM stg_users
), opened AS (
    SELECT * FROM seen
    WINDOW earlier AS (PARTITION BY user_sk ORDER BY taken ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0
        OR (first_value(updated_at) OVER earlier IS NOT NULL AND updated_at > max(updated_at) OVER earlier)
)
SELECT
    * EXCLUDE (taken, silver_loaded_at),
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY user_sk ORDER BY taken) AS valid_to
FROM opened
