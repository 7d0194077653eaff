SELECT
    $key(raw_id) AS studio_sk,
    raw_id AS studio_nk,
    $key(user_id) AS user_sk,
    nullif(trim(r.studio_name, ' '), '') AS studio_name,
    ifnull(lower(r.plan_type), 'unknown') AS plan_type,
    $time(r.created_at) AS created_at,
    $time(r.updated_at) AS updated_at,
    _loaded_at AS bronze_loaded_at,
    $run_time() AS silver_loaded_at
FROM raw_studios r
QUALIFY raw_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY raw_id
    ORDER BY $time(r.updated_at) DESC, _loaded_at DESC, _filename DESC, user_id DESC, r.studio_name DESC,
        r.plan_type DESC, r.created_at DESC, r.updated_at DESC
)
