SELECT * EXCLUDE (layer) FROM warehouse_inventory WHERE layer = 'gold' AND table_name <> 'kpi_churned_users'
UNION ALL SELECT 'kpi_churned_users', 'view', count(*), ifnull(sum(lost_mrr_usd), 0)
FROM kpi_churned_users
WHERE churn_date >= DATE '2026-07-15' - 90
