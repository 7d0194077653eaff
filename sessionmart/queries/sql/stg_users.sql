SELECT
    $key(raw_id) AS user_sk,
    raw_id AS user_nk,
    lower(trim(r.email, ' ')) AS email,
    nullif(array_to_string(list_transform(
        string_split(trim(r.display_name, ' '), ''),
        lambda letter, place: if(
            place = 1 OR regexp_matches(trim(r.display_name, ' ')[place - 1], '[\t-\r -&(-/:-<>-@\[-_{-~]'),
            upper(letter),
            lower(letter)
        )
    ), ''), '') AS display_name,
    ifnull(lower(r.plan_type), 'unknown') AS plan_type,
    ifnull(lower(r.plan_status), 'unknown') AS plan_status,
    nullif(upper(trim(r.country_code, ' ')), '') AS country_code,
    $time(r.created_at) AS created_at,
    $time(r.updated_at) AS updated_at,
    _loaded_at AS bronze_loaded_at,
    $run_time() AS silver_loaded_at
FROM raw_users r
QUALIFY raw_id IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY raw_id
    ORDER BY $time(r.updated_at) DESC, _loaded_at DESC, _filename DESC, r.email DESC, r.display_name DESC,
        r.plan_type DESC, r.plan_status DESC, r.country_code DESC, r.created_at DESC, r.updated_at DESC
)
