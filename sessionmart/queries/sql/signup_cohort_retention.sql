WITH members AS (
    SELECT user_sk, created_at, count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_users
    FROM stg_users
), activity AS (
    SELECT
        strftime(created_at, '%Y-%m') AS cohort_month,
        date_diff('month', created_at, started_at)::INTEGER AS months_since_signup,
        cohort_users,
        count(DISTINCT user_sk) AS active_users
    FROM members
    JOIN fact_recording ON host_user_sk = user_sk
    WHERE started_at::DATE <= $today() AND months_since_signup >= 0
    GROUP BY ALL
)
SELECT *, $ratio(active_users, cohort_users, 4)::DECIMAL(5, 4) AS retention FROM activity
