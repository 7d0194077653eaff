SELECT
    COLUMNS('date_key')::INTEGER,
    COLUMNS('date_value')::DATE,
    COLUMNS('^(year|quarter_num|month_num|week_num|day_of_week)$')::INTEGER,
    COLUMNS('is_weekend')::BOOLEAN,
    month_name,
    year_month
FROM raw_calendar
