WITH files AS (
    SELECT feed, object_key, count(DISTINCT delivered_at) - 1 AS ignored_deliveries
    FROM landing_lines
    WHERE feed IN ('users', 'studios', 'recordings', 'participants', 'subscriptions')
    GROUP BY ALL
)
SELECT
    feed, object_key, count(fields) AS landed_rows, count(line.feed) - count(fields) AS rejected_lines,
    ignored_deliveries
FROM files
LEFT JOIN delivered_lines line USING (feed, object_key)
GROUP BY ALL
