SELECT stream_id, user_id, track_id, artist_id, listened_at, duration_ms, completed
FROM raw_streams
QUALIFY stream_id = min(stream_id) OVER (PARTITION BY user_id, listened_at)
