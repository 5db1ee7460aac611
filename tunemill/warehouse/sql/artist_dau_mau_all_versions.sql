SELECT DISTINCT date_id, artist_id, artist_name, count(DISTINCT user_id) OVER that_day AS dau,
       sum(duration_ms) OVER that_day / 3600000 AS listening_hours,
       count(DISTINCT user_id) OVER that_month AS mau,
       (dau * 20000 + mau) // (2 * mau) / 100 AS dau_mau_ratio
FROM {{dated_plays}} JOIN {{dim_artist_scd2_load}} USING (artist_id)
WHERE is_current AND track_id IN (SELECT track_id FROM raw_tracks)
  AND day BETWEEN DATE '2022-01-01' AND DATE '2024-04-30'
  AND (day >= DATE '2024-04-16' OR artist_id IN (
      SELECT artist_id FROM artist_snapshots WHERE snapshot_date = DATE '2024-04-16'))
WINDOW that_day AS (PARTITION BY artist_id, day),
       that_month AS (PARTITION BY artist_id, date_trunc('month', day))
