SELECT unnest(['before', 'after']) AS stage, table_name, row_count, control_total
FROM warehouse_inventory_until_20260601
UNION ALL
SELECT 'refreshed', table_name, row_count, control_total
FROM warehouse_inventory
