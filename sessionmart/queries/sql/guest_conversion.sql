SELECT
    account.user_sk,
    count(*) OVER (PARTITION BY account.user_sk) AS guest_visits,
    joined_at AS first_visit_at,
    recording_sk AS first_recording_sk,
    host_user_sk AS referrer_user_sk,
    (created_at::DATE - joined_at::DATE)::INTEGER AS days_to_signup
FROM stg_users account
JOIN attendances visit ON visit.user_sk IS NULL AND guest_email = email AND joined_at < created_at
QUALIFY row_number() OVER (PARTITION BY account.user_sk ORDER BY joined_at, participant_sk) = 1
