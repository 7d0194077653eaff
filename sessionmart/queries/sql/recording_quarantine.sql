WITH broken AS (
    SELECT table_name, row_key, column_name || ':not_null' AS reason FROM check_not_null
    UNION ALL SELECT table_name, row_key, column_name || ':between' FROM check_between
    UNION ALL SELECT table_name, row_key, column_name || ':relationships' FROM check_relationships
    UNION ALL SELECT 'fact_recording', recording_sk, 'recording_type:accepted_values'
    FROM fact_recording WHERE recording_type NOT IN ('audio', 'video', 'screen', 'unknown')
)
SELECT
    recording_sk, recording_nk, count(*)::INTEGER AS failed_checks, string_agg(reason, ',' ORDER BY reason) AS reasons
FROM fact_recording
JOIN broken ON table_name = 'fact_recording' AND row_key = recording_sk
GROUP BY ALL
