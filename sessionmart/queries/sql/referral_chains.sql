WITH RECURSIVE links AS (
    SELECT child.user_sk, referrer.user_sk AS parent
    FROM guest_conversion
    JOIN stg_users child USING (user_sk)
    JOIN stg_users referrer ON referrer.user_sk = referrer_user_sk AND referrer.created_at < child.created_at
), ancestry AS (
    SELECT user_sk, user_sk AS ancestor, 0 AS steps FROM stg_users
    UNION ALL
    SELECT ancestry.user_sk, parent, steps + 1 FROM ancestry JOIN links ON links.user_sk = ancestor
), above AS (
    SELECT
        user_sk, max(ancestor) FILTER (steps = 1) AS parent_user_sk, arg_max(ancestor, steps) AS root_user_sk,
        max(steps) AS depth
    FROM ancestry GROUP BY ALL
), below AS (
    SELECT ancestor AS user_sk, count(*) FILTER (steps = 1) AS direct_referrals, count(*) - 1 AS total_referrals
    FROM ancestry GROUP BY ALL
)
SELECT * FROM above JOIN below USING (user_sk)
