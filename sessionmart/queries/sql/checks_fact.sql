SELECT * FROM column_checks WHERE table_name = 'fact_recording'
