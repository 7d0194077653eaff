SELECT * FROM column_checks WHERE table_name IN ('stg_recordings', 'stg_participants')
