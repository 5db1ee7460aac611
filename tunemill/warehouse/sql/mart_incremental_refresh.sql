SELECT artist_id, CAST(year(day) AS SMALLINT) AS year, CAST(month(day) AS SMALLINT) AS month,
       count(*) AS plays, count(DISTINCT user_id) AS mau,
       sum(duration_ms) / 3600000 AS listening_hours,
       bool_or(coalesce(loaded_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00', true)) AS refreshed
FROM {{loadable_plays}}
GROUP BY ALL
