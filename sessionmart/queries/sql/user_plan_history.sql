WITH versions AS (
    SELECT
        $key(raw_id) AS user_sk,
        $time(updated_at) AS valid_from,
        ifnull(lower(r.plan_type), 'unknown') AS plan_type,
        ifnull(lower(r.plan_status), 'unknown') AS plan_status
    FROM raw_users r
    WHERE raw_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY raw_id, valid_from
        ORDER BY _loaded_at DESC, _filename DESC, email DESC, display_name DESC, r.plan_type DESC, r.plan_status DESC
    )
), changes AS (
    SELECT * FROM versions
    QUALIFY [plan_type, plan_status]
        IS DISTINCT FROM lag([plan_type, plan_status]) OVER (PARTITION BY user_sk ORDER BY valid_from)
)
SELECT
    user_sk, valid_from, lead(valid_from) OVER in_order AS valid_to, plan_type, plan_status,
    lag(plan_type) OVER in_order AS previous_plan_type
FROM changes
WINDOW in_order AS (PARTITION BY user_sk ORDER BY valid_from)
