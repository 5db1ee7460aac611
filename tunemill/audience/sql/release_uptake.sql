SELECT track_id, t.artist_id, release_date,
       count(*) FILTER (day < release_date) AS early_plays,
       count(*) FILTER (day - release_date BETWEEN 0 AND 6) AS plays_7d,
       count(*) FILTER (day - release_date BETWEEN 0 AND 27) AS plays_28d,
       count(DISTINCT user_id) FILTER (day - release_date BETWEEN 0 AND 27) AS listeners_28d
FROM {{loadable_plays}} JOIN raw_tracks t USING (track_id)
GROUP BY ALL
HAVING min(day - release_date) <= 27
