SELECT DISTINCT date_id, artist_id, artist_name, count(DISTINCT user_id) OVER that_day AS dau,
       sum(duration_ms) OVER that_day / 3600000 AS listening_hours,
       count(DISTINCT user_id) OVER that_month AS mau,
       (dau * 20000 + mau) // (2 * mau) / 100 AS dau_mau_ratio
FROM {{loadable_plays}} JOIN raw_artists USING (artist_id)
WINDOW that_day AS (PARTITION BY artist_id, day),
       that_month AS (PARTITION BY artist_id, date_trunc('month', day))
