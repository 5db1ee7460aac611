WITH merged AS {{catalogue_chart_merge}},
played AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY primary_artist, day) AS dau,
           count(DISTINCT user_id) OVER (PARTITION BY primary_artist, date_id // 100) AS mau
    FROM {{loadable_plays}}
    JOIN (SELECT DISTINCT primary_artist, track_id FROM merged) USING (track_id)
), completion AS (
    SELECT primary_artist, count(*) AS n,
           (count(*) FILTER (completed) * 20000 + n) // (2 * n) / 100 AS completion_rate
    FROM played GROUP BY primary_artist
), stickiness AS (
    SELECT primary_artist, (sum(dau) * 20000 + sum(mau)) // (2 * sum(mau)) / 100 AS dau_mau_ratio
    FROM (SELECT DISTINCT primary_artist, day, dau, mau FROM played) GROUP BY primary_artist
), profile AS (
    SELECT primary_artist,
           lower(primary_artist) IN (SELECT lower(roster_name) FROM artist_roster) AS on_roster,
           avg(popularity) AS avg_popularity, coalesce(sum(platform_streams), 0) AS total_streams,
           avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
           avg(valence) AS avg_valence, avg(tempo) AS avg_tempo
    FROM merged GROUP BY primary_artist
)
SELECT profile.*, coalesce(n, 0) AS plays, completion_rate, dau_mau_ratio
FROM profile
LEFT JOIN completion USING (primary_artist)
LEFT JOIN stickiness USING (primary_artist)
