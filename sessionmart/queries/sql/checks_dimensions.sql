SELECT * FROM column_checks WHERE table_name IN ('dim_user', 'dim_studio')
