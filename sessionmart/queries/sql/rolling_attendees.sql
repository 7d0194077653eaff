SELECT date_value, count(*) AS attendances_30d, count(DISTINCT ifnull('user ' || user_sk, 'guest ' || guest_email))
    AS people_30d
FROM dim_date
JOIN stg_participants ON joined_at::DATE BETWEEN date_value - 30 AND date_value
WHERE date_value <= $today() AND (user_sk IS NOT NULL OR guest_email IS NOT NULL)
GROUP BY ALL
