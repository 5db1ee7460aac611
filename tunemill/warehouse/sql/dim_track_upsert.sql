SELECT row_number() OVER (
           ORDER BY coalesce(t.loaded_at >= TIMESTAMPTZ '2024-04-16 00:00:00+00', true), track_id
       ) AS track_key,
       track_id, a.artist_id, a.valid_from AS artist_valid_from, track_name, album_name,
       release_date, duration_ms, explicit, CAST(danceability AS DOUBLE) AS danceability,
       CAST(energy AS DOUBLE) AS energy, CAST(valence AS DOUBLE) AS valence,
       CAST(tempo AS DOUBLE) AS tempo
FROM raw_tracks t
LEFT JOIN {{dim_artist_scd2_load}} a ON a.artist_id = t.artist_id AND a.is_current
