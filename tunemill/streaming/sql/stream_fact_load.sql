SELECT stream_id, date_id, user_id, track_id, artist_id, artist_name, listened_at, duration_ms,
       completed, source
FROM {{loadable_plays}} JOIN raw_artists USING (artist_id)
