WITH days AS (
    SELECT unnest(generate_series(
        least(min(started_at)::DATE, DATE '2020-01-01'),
        greatest(max(started_at)::DATE, DATE '2035-12-31'),
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM fact_recording
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS date_value, year(d)::INTEGER AS year,
    quarter(d)::INTEGER AS quarter_num, month(d)::INTEGER AS month_num, week(d)::INTEGER AS week_num,
    isodow(d)::INTEGER AS day_of_week, isodow(d) > 5 AS is_weekend, monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS year_month
FROM days
WHERE strftime(d, '%Y%m%d')::INTEGER NOT IN (SELECT date_key FROM dim_date)
