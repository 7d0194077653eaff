SELECT * FROM column_checks WHERE table_name IN ('stg_users', 'stg_studios', 'stg_subscriptions')
