SELECT track_genre, count(*) AS track_count,
       round_even(avg(popularity) * 1000, 0) / 1000 AS avg_popularity,
       round_even(avg(danceability) * 1000, 0) / 1000 AS avg_danceability,
       round_even(avg(energy) * 1000, 0) / 1000 AS avg_energy
FROM {{catalogue_chart_merge}}
WHERE track_genre IS NOT NULL
GROUP BY track_genre
