SELECT
    studio_sk, studio_nk, studio_name, studio.plan_type,
    email AS owner_email, display_name AS owner_name, plan_tier AS owner_plan_tier, country_code,
    studio.created_at, studio.updated_at, $run_time() AS dwh_updated_at
FROM stg_studios studio
LEFT JOIN dim_user USING (user_sk)
