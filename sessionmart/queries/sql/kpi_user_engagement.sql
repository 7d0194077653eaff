WITH hosts AS (
    SELECT
        user_sk, user_nk, email, display_name, plan_tier, plan_type, country_code, current_mrr_usd,
        count(recording_sk) AS lifetime_sessions,
        ifnull(sum(duration_minutes), 0)::DECIMAL(38, 1) AS total_minutes_recorded,
        sum(participant_count) AS heads,
        count(participant_count) AS counted,
        max(started_at) AS latest
    FROM dim_user
    LEFT JOIN fact_recording ON host_user_sk = user_sk
    GROUP BY ALL
)
SELECT
    * EXCLUDE (heads, counted, latest),
    $ratio(heads, counted, 1) AS avg_participants_per_session,
    latest AS last_session_at,
    ($today() - latest::DATE)::INTEGER AS days_since_last_session
FROM hosts
