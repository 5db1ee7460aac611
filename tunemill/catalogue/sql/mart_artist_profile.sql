SELECT primary_artist, count(*) AS track_count,
       round_even(avg(popularity) * 1000, 0) / 1000 AS avg_popularity,
       round_even(avg(danceability) * 1000, 0) / 1000 AS avg_danceability,
       round_even(avg(energy) * 1000, 0) / 1000 AS avg_energy,
       round_even(avg(valence) * 1000, 0) / 1000 AS avg_valence,
       round_even(avg(tempo) * 1000, 0) / 1000 AS avg_tempo,
       round_even(coalesce(sum(platform_streams), 0) * 1000, 0) / 1000 AS total_streams
FROM {{catalogue_chart_merge}}
GROUP BY primary_artist
