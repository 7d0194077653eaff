SELECT * FROM column_checks
UNION ALL SELECT 'fact_recording', 'duration_seconds', 'no_negative_duration', count(*), if(count(*), 'fail', 'pass')
FROM check_negative_duration
UNION ALL SELECT 'fact_recording', 'studio_sk', 'no_orphaned_recordings', count(*), if(count(*), 'fail', 'pass')
FROM check_orphaned_recordings
UNION ALL SELECT 'stg_subscriptions', 'mrr_usd_normalised', 'no_zero_paid_mrr', count(*), if(count(*), 'fail', 'pass')
FROM check_zero_paid_mrr
