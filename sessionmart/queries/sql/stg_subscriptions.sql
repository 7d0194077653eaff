WITH newest AS (
    SELECT *, $number(mrr_usd, 10, 2) AS price, $time(end_date)::DATE AS last_day
    FROM raw_subscriptions
    QUALIFY raw_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY raw_id
        ORDER BY last_day DESC, _loaded_at DESC, _filename DESC, user_id DESC, plan_type DESC, billing_cycle DESC,
            mrr_usd DESC, start_date DESC, end_date DESC, cancellation_reason DESC
    )
)
SELECT
    $key(raw_id) AS subscription_sk,
    raw_id AS subscription_nk,
    $key(user_id) AS user_sk,
    ifnull(lower(n.plan_type), 'unknown') AS plan_type,
    ifnull(lower(n.billing_cycle), 'unknown') AS billing_cycle,
    price AS mrr_usd,
    if(lower(n.billing_cycle) = 'annual', $ratio(price, 12, 2)::DECIMAL(10, 2), price) AS mrr_usd_normalised,
    $time(n.start_date)::DATE AS start_date,
    last_day AS end_date,
    nullif(trim(n.cancellation_reason, ' '), '') AS cancellation_reason,
    (n.end_date IS NULL OR last_day >= $today()) IS TRUE AS is_active,
    _loaded_at AS bronze_loaded_at,
    $run_time() AS silver_loaded_at
FROM newest n
