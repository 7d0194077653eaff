WITH RECURSIVE reads (table_name, source) AS (
    VALUES ('dim_user', 'stg_users'), ('dim_user', 'stg_subscriptions'),
        ('dim_studio', 'stg_studios'), ('dim_studio', 'dim_user'),
        ('fact_recording', 'stg_recordings'),
        ('kpi_monthly_recording_activity', 'fact_recording'), ('kpi_monthly_recording_activity', 'dim_date'),
        ('kpi_user_engagement', 'dim_user'), ('kpi_user_engagement', 'fact_recording'),
        ('kpi_mrr_summary', 'dim_user'),
        ('kpi_churned_users', 'stg_subscriptions'), ('kpi_churned_users', 'kpi_user_engagement'),
        ('kpi_studio_leaderboard', 'dim_studio'), ('kpi_studio_leaderboard', 'fact_recording')
), upstream AS (
    SELECT * FROM reads
    UNION SELECT u.table_name, r.source FROM upstream u JOIN reads r ON r.table_name = u.source
), skipped_dimensions AS (
    SELECT if(table_name = 'dim_user', 'host_user_sk', 'studio_sk') AS link
    FROM upstream
    WHERE table_name LIKE 'dim%' AND source IN (SELECT table_name FROM quality_report WHERE failures > 0)
), results AS (
    SELECT table_name, count(*) AS checks, count(*) FILTER (failures > 0) AS failed
    FROM quality_report
    WHERE check_name NOT IN ('relationships', 'no_orphaned_recordings')
        OR column_name NOT IN (SELECT link FROM skipped_dimensions)
    GROUP BY ALL
), blocks AS (
    SELECT * FROM upstream WHERE source IN (SELECT table_name FROM results WHERE failed > 0)
), skipped AS (
    SELECT table_name, string_agg(source, ',' ORDER BY source) AS blocked_by
    FROM blocks
    WHERE source NOT IN (SELECT table_name FROM blocks)
    GROUP BY ALL
)
SELECT
    table_name,
    CASE WHEN blocked_by IS NOT NULL THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'ok' END AS status,
    if(blocked_by IS NULL, row_count, NULL) AS row_count,
    if(blocked_by IS NULL, ifnull(checks, 0), 0) AS checks_run,
    if(blocked_by IS NULL, ifnull(failed, 0), 0) AS failed_checks,
    blocked_by
FROM warehouse_inventory
LEFT JOIN results USING (table_name)
LEFT JOIN skipped USING (table_name)
