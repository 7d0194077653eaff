SELECT 'raw_users' AS table_name, raw_id, _loaded_at, $time(updated_at) AS happened_at FROM raw_users
UNION ALL SELECT 'raw_studios', raw_id, _loaded_at, $time(updated_at) FROM raw_studios
UNION ALL SELECT 'raw_recordings', raw_id, _loaded_at, $time(ended_at) FROM raw_recordings
UNION ALL SELECT 'raw_participants', raw_id, _loaded_at, NULL FROM raw_participants
UNION ALL SELECT 'raw_subscriptions', raw_id, _loaded_at, NULL FROM raw_subscriptions
