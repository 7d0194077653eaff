-- The record lines of each file's first delivery, with the fields of the good ones.
WITH layouts (feed, width, members) AS (
    VALUES ('studios', 6, NULL), ('recordings', 11, NULL), ('subscriptions', 8, NULL),
        ('users', NULL, [
            'raw_id', 'email', 'display_name', 'plan_type', 'plan_status', 'country_code', 'created_at', 'updated_at'
        ]),
        ('participants', NULL, ['raw_id', 'recording_id', 'user_id', 'guest_email', 'role', 'joined_at', 'left_at'])
), lines AS (
    SELECT DISTINCT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS tokens
    FROM landing_lines
    QUALIFY delivered_at = min(delivered_at) OVER (PARTITION BY feed, object_key)
)
SELECT
    feed,
    object_key,
    line_no,
    line_text,
    CASE
        WHEN len(tokens) = width AND array_to_string(tokens, ',') = line_text
            THEN [if(token LIKE '"%', replace(token[2:-2], '""', '"'), nullif(token, '')) FOR token IN tokens]
        WHEN width IS NULL AND json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            THEN [if(json_valid(line_text), line_text, '{}') ->> member FOR member IN members]
    END AS fields
FROM lines
JOIN layouts USING (feed)
WHERE line_text <> '' AND (width IS NULL OR line_no <> 1)
