WITH before AS (
    SELECT user_sk, email, plan_type, plan_status, plan_tier, country_code, current_mrr_usd FROM dim_user_until_20260101
), after AS (
    SELECT user_sk, email, plan_type, plan_status, plan_tier, country_code, current_mrr_usd FROM dim_user
)
SELECT
    after.*,
    CASE WHEN before.user_sk IS NULL THEN 'new' WHEN before IS DISTINCT FROM after THEN 'changed' ELSE 'same' END
        AS outcome
FROM after
LEFT JOIN before ON before.user_sk = after.user_sk
