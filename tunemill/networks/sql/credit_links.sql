WITH credited AS {{credited_artists}}
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS tracks,
       avg(a.popularity) AS avg_popularity
FROM credited a JOIN credited b USING (line_no)
GROUP BY ALL
