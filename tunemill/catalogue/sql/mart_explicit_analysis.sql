SELECT primary_artist, explicit, count(*) AS track_count,
       round_even(avg(popularity) * 100, 0) / 100 AS avg_popularity
FROM {{catalogue_chart_merge}}
GROUP BY primary_artist, explicit
