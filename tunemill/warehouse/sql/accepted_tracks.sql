SELECT * FROM track_inbox
WHERE length(track_id) <= 64 AND length(artist_id) <= 64 AND length(track_name) <= 512
  AND coalesce(length(album_name), 0) <= 512
