WITH labels (table_name, column_name, bad_value) AS (
    SELECT 'stg_users', unnest(['plan_type', 'plan_status']), unnest([plan_type, plan_status]) FROM stg_users
    UNION ALL SELECT 'stg_studios', 'plan_type', plan_type FROM stg_studios
    UNION ALL SELECT 'stg_subscriptions', unnest(['plan_type', 'billing_cycle']), unnest([plan_type, billing_cycle])
    FROM stg_subscriptions
    UNION ALL SELECT 'stg_recordings', unnest(['recording_type', 'status']), unnest([recording_type, status])
    FROM stg_recordings
    UNION ALL SELECT 'stg_participants', 'participant_role', participant_role FROM stg_participants
    UNION ALL
    SELECT 'dim_user', unnest(['plan_type', 'plan_status', 'plan_tier']), unnest([plan_type, plan_status, plan_tier])
    FROM dim_user
    UNION ALL
    SELECT 'fact_recording', unnest(['recording_type', 'duration_bucket']), unnest([recording_type, duration_bucket])
    FROM fact_recording
), accepted (column_name, listed) AS (
    VALUES ('plan_type', ['free', 'standard', 'pro', 'business', 'enterprise', 'unknown']),
        ('plan_status', ['active', 'churned', 'trial', 'unknown']),
        ('recording_type', ['audio', 'video', 'screen', 'unknown']),
        ('status', ['completed']),
        ('participant_role', ['host', 'guest', 'producer']),
        ('billing_cycle', ['monthly', 'annual', 'unknown']),
        ('plan_tier', ['Tier 1', 'Tier 2', 'Tier 3', 'Tier 4', 'Free']),
        ('duration_bucket', ['short', 'medium', 'long'])
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM labels
JOIN accepted USING (column_name)
WHERE NOT list_contains(listed, bad_value)
GROUP BY ALL
