WITH plays AS {{loadable_plays}}
SELECT lookup, stream_id, user_id, track_id, artist_id, listened_at
FROM (
    SELECT 'day' AS lookup, * FROM plays WHERE date_id = 20240229
    UNION ALL
    SELECT 'time', * FROM plays
    WHERE listened_at >= TIMESTAMPTZ '2024-01-31 22:00:00+00'
      AND listened_at < TIMESTAMPTZ '2024-02-01 02:00:00+00'
    UNION ALL
    SELECT 'artist', * FROM plays
    WHERE date_id // 100 = 202403
      AND artist_id = (SELECT artist_id FROM plays GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT 'user', * FROM plays
    WHERE user_id = (SELECT user_id FROM plays GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
