SELECT * FROM {{dated_plays}}
WHERE track_id IN (SELECT track_id FROM raw_tracks)
  AND artist_id IN (SELECT artist_id FROM raw_artists)
  AND year(day) BETWEEN 2022 AND 2025
