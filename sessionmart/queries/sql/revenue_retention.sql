WITH plans_then AS (
    SELECT user_sk, plan_type, sum(mrr) AS paid
    FROM paid_terms WHERE $today() - 365 BETWEEN start_date AND last_day GROUP BY ALL
), payers AS (
    SELECT
        first(plan_type ORDER BY paid DESC, plan_type DESC) AS plan_type,
        sum(paid) AS was,
        (
            SELECT ifnull(sum(mrr), 0) FROM paid_terms t
            WHERE t.user_sk = plans_then.user_sk AND $today() BETWEEN start_date AND last_day
        ) AS now
    FROM plans_then
    GROUP BY user_sk
), totals AS (
    SELECT
        plan_type, count(*) AS starting_users, count(*) FILTER (now > 0) AS retained_users,
        sum(was) AS starting_mrr_usd, sum(now) AS current_mrr_usd,
        (100 * sum(was))::BIGINT AS cents, 100 * sum(now) AS net, 100 * sum(least(was, now)) AS gross
    FROM payers
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, net, gross), $ratio(net, cents, 4) AS net_retention, $ratio(gross, cents, 4) AS gross_retention
FROM totals
