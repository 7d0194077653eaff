SELECT i.*, (SELECT count(*) FROM quality_report q WHERE q.table_name = i.table_name AND failures > 0) AS failed_checks
FROM warehouse_inventory i
