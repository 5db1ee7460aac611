SELECT lower(track_genre) AS genre, feature, count(*) AS tracks, avg(value) AS mean_value,
       median(value) AS median_value, stddev_samp(value) AS std_dev,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT popularity) > 1
            THEN corr(value, popularity) END AS popularity_corr
FROM {{clean_catalogue}}
UNPIVOT (value FOR feature IN (danceability, energy, loudness, speechiness, acousticness,
                               instrumentalness, liveness, valence, tempo))
WHERE track_genre IS NOT NULL
GROUP BY genre, feature
