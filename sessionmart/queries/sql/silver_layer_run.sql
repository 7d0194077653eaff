WITH before (table_name, row_key, was) AS (
    SELECT 'stg_users', user_sk, to_json(t) FROM stg_users_until_20260601 t
    UNION ALL SELECT 'stg_studios', studio_sk, to_json(t) FROM stg_studios_until_20260601 t
    UNION ALL SELECT 'stg_recordings', recording_sk, to_json(t) FROM stg_recordings_until_20260601 t
    UNION ALL SELECT 'stg_participants', participant_sk, to_json(t) FROM stg_participants_until_20260601 t
    UNION ALL SELECT 'stg_subscriptions', subscription_sk, to_json(t) FROM stg_subscriptions_until_20260601 t
), after (table_name, row_key, now) AS (
    SELECT 'stg_users', user_sk, to_json(t) FROM stg_users t
    UNION ALL SELECT 'stg_studios', studio_sk, to_json(t) FROM stg_studios t
    UNION ALL SELECT 'stg_recordings', recording_sk, to_json(t) FROM stg_recordings t
    UNION ALL SELECT 'stg_participants', participant_sk, to_json(t) FROM stg_participants t
    UNION ALL SELECT 'stg_subscriptions', subscription_sk, to_json(t) FROM stg_subscriptions t
)
SELECT
    table_name,
    count(row_key) FILTER (was IS NULL) AS inserted,
    count(row_key) FILTER (was <> now) AS updated,
    count(row_key) FILTER (was = now) AS unchanged,
    count(row_key) FILTER (now IS NULL) AS kept,
    count(row_key) AS row_count
FROM (SELECT * FROM before FULL JOIN after USING (table_name, row_key))
RIGHT JOIN (SELECT replace(table_name, 'raw_', 'stg_') AS table_name FROM freshness_limits) USING (table_name)
GROUP BY ALL
