SELECT
    column_name,
    raw_value,
    CASE column_name
        WHEN 'email' THEN lower(trim(raw_value, ' '))
        WHEN 'country_code' THEN nullif(upper(trim(raw_value, ' ')), '')
        WHEN 'display_name' THEN nullif(array_to_string(list_transform(
            string_split(trim(raw_value, ' '), ''),
            lambda letter, place: if(
                place = 1 OR regexp_matches(trim(raw_value, ' ')[place - 1], '[\t-\r -&(-/:-<>-@\[-_{-~]'),
                upper(letter),
                lower(letter)
            )
        ), ''), '')
        ELSE ifnull(lower(raw_value), 'unknown')
    END AS clean_value,
    count(*) AS row_count
FROM raw_users
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (email, display_name, plan_type, plan_status, country_code))
GROUP BY column_name, raw_value
