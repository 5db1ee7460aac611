WITH cells(table_name, column_name, size) AS (
    SELECT 'streams', * FROM (
        SELECT length(CAST(COLUMNS('_id$|listened_at|source|country_code|device_type') AS VARCHAR))
        FROM raw_streams) UNPIVOT INCLUDE NULLS (size FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'artists', * FROM (
        SELECT length(COLUMNS('_id$|_name$'))
        FROM raw_artists) UNPIVOT INCLUDE NULLS (size FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'tracks', * FROM (
        SELECT length(COLUMNS('_id$|_name$'))
        FROM raw_tracks) UNPIVOT INCLUDE NULLS (size FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'user_subscriptions', * FROM (
        SELECT length(CAST(COLUMNS('user_id|_type$|event_at') AS VARCHAR))
        FROM raw_subscriptions) UNPIVOT INCLUDE NULLS (size FOR name IN (COLUMNS(*)))
), declared(table_name, column_name, is_required, most) AS (
    VALUES ('streams', 'stream_id', true, NULL), ('streams', 'user_id', true, 64),
           ('streams', 'track_id', true, 64), ('streams', 'artist_id', true, 64),
           ('streams', 'listened_at', true, NULL), ('streams', 'source', false, 32),
           ('streams', 'country_code', false, 2), ('streams', 'device_type', false, 16),
           ('artists', 'artist_id', true, 64), ('artists', 'artist_name', true, 256),
           ('tracks', 'track_id', true, 64), ('tracks', 'artist_id', true, 64),
           ('tracks', 'track_name', true, 512), ('tracks', 'album_name', false, 512),
           ('user_subscriptions', 'user_id', true, 64),
           ('user_subscriptions', 'event_type', true, 32),
           ('user_subscriptions', 'event_at', true, NULL),
           ('user_subscriptions', 'plan_type', false, 16)
), rules AS (
    SELECT *, 'required' AS rule FROM declared WHERE is_required
    UNION ALL SELECT *, 'length' FROM declared WHERE most IS NOT NULL
)
SELECT table_name, column_name, rule,
       count(cells.table_name) FILTER (if(rule = 'length', size > most, size IS NULL)) AS violations,
       count(cells.table_name) AS rows_checked
FROM rules LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
