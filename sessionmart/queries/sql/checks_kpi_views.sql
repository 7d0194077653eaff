SELECT * FROM column_checks WHERE table_name LIKE 'kpi%'
