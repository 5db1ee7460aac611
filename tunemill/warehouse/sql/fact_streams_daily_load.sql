SELECT stream_id AS stream_key, date_id, user_id, track_id, artist_id, listened_at, duration_ms,
       completed, source
FROM {{loadable_plays}}
WHERE date_id IN (20240229, 20240301)
