WITH rules(table_name, column_name, rule, bound) AS (VALUES
    ('play_inbox', 'user_id', 'required', NULL), ('play_inbox', 'track_id', 'required', NULL),
    ('play_inbox', 'artist_id', 'required', NULL), ('play_inbox', 'listened_at', 'required', NULL),
    ('play_inbox', 'user_id', 'length', 64), ('play_inbox', 'track_id', 'length', 64),
    ('play_inbox', 'artist_id', 'length', 64), ('play_inbox', 'source', 'length', 32),
    ('play_inbox', 'country_code', 'length', 2), ('play_inbox', 'device_type', 'length', 16),
    ('play_inbox', 'duration_ms', 'range', NULL),
    ('track_listings', 'track_id', 'required', NULL),
    ('track_listings', 'track_name', 'required', NULL),
    ('track_listings', 'track_id', 'length', 64), ('track_listings', 'track_name', 'length', 512),
    ('track_listings', 'album_name', 'length', 512),
    ('track_listings', 'duration_ms', 'range', NULL),
    ('track_listings', 'danceability', 'range', 9.9995),
    ('track_listings', 'energy', 'range', 9.9995), ('track_listings', 'valence', 'range', 9.9995),
    ('track_listings', 'tempo', 'range', 9999.995)
), cells AS (
    SELECT *, TRY_CAST(regexp_extract(cell, {{number_pattern}}, 1) AS DOUBLE) AS number
    FROM (
        SELECT 'play_inbox' AS table_name, * FROM play_inbox
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
        UNION ALL
        SELECT 'track_listings', * FROM {{listings_with_nulls}}
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    )
)
SELECT table_name, column_name, rule,
       count(line_no) FILTER (
           CASE WHEN rule = 'required' THEN cell IS NULL
                WHEN rule = 'length' THEN length(cell) > bound
                WHEN NOT isfinite(number) THEN false
                WHEN bound IS NULL THEN number NOT BETWEEN -2147483648 AND 2147483647
                ELSE abs(number) >= bound END
       ) AS violations,
       count(line_no) AS rows_checked
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule
