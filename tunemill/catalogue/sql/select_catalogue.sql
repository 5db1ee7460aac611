SELECT track_id,
       trim(regexp_replace(regexp_extract(artists, '^[^;,]*'), {{outer_space_pattern}}, '', 'g'),
            '''"[]') AS primary_artist,
       track_name, album_name, popularity, duration_min, explicit, danceability, energy, loudness,
       speechiness, acousticness, valence, tempo, track_genre
FROM {{clean_catalogue}}
WHERE line_no IN (SELECT line_no FROM {{tested_listings}} WHERE by_genre OR by_roster)
