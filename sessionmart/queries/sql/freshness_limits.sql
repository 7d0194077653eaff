SELECT * FROM (
    VALUES ('raw_users', 2, 12), ('raw_studios', 2, 12), ('raw_recordings', 1, 6), ('raw_participants', 1, 6),
        ('raw_subscriptions', 6, 24)
) limits (table_name, warn_after_hours, error_after_hours)
