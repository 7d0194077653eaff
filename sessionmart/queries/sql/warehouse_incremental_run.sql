WITH rebuilt AS (
    SELECT 1 AS run_no, * FROM warehouse_inventory_until_20260101
    UNION ALL SELECT 2, * FROM warehouse_inventory_until_20260601
    UNION ALL SELECT 3, * FROM warehouse_inventory
), completed AS (
    SELECT 1 AS merged_in, * FROM fact_recording_until_20260101
    UNION ALL SELECT 2, * FROM fact_recording_until_20260601
    UNION ALL SELECT 3, * FROM fact_recording
), stored AS (
    SELECT * FROM (SELECT unnest(range(merged_in, 4))::INTEGER AS run_no, * FROM completed)
    QUALIFY merged_in = max(merged_in) OVER (PARTITION BY run_no, recording_sk)
), never_deleted AS (
    SELECT
        run_no, unnest(['stg_recordings', 'fact_recording']) AS table_name, count(*) AS kept_rows,
        ifnull(sum(storage_mb), 0) AS kept_total
    FROM stored GROUP BY run_no
    UNION ALL SELECT run_no, 'kpi_monthly_recording_activity', count(DISTINCT (year_month, recording_type)), NULL
    FROM stored JOIN dim_date USING (date_key) GROUP BY run_no
)
SELECT run_no, table_name, ifnull(kept_rows, row_count) AS row_count, ifnull(kept_total, control_total) AS control_total
FROM rebuilt
LEFT JOIN never_deleted USING (run_no, table_name)
