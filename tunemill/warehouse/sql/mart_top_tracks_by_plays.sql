SELECT track_id, track_name, artist_name, release_date, count(*) AS total_streams,
       count(*) FILTER (completed) AS completed_streams,
       (completed_streams * 20000 + total_streams) // (2 * total_streams) / 100 AS completion_rate,
       avg(danceability) AS avg_danceability, avg(energy) AS avg_energy
FROM {{loadable_plays}} JOIN raw_artists USING (artist_id) JOIN raw_tracks USING (track_id)
GROUP BY track_id, track_name, artist_name, release_date
