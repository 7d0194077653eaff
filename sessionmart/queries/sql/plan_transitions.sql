SELECT
    strftime(valid_from, '%Y-%m') AS year_month,
    previous_plan_type AS from_plan,
    plan_type AS to_plan,
    CASE sign(list_position(ladder, plan_type) - list_position(ladder, previous_plan_type))
        WHEN 1 THEN 'upgrade' WHEN -1 THEN 'downgrade' ELSE 'unranked'
    END AS direction,
    count(*) AS moves,
    count(DISTINCT user_sk) AS users
FROM (SELECT *, ['free', 'standard', 'pro', 'business', 'enterprise'] AS ladder FROM user_plan_history)
WHERE previous_plan_type <> plan_type
GROUP BY ALL
