SELECT * FROM artist_inbox WHERE length(artist_id) <= 64 AND length(artist_name) <= 256
