SELECT *,
       CAST((plays * 20000 + sum(plays) OVER that_month) // (2 * sum(plays) OVER that_month)
            AS BIGINT) / 100 AS play_share
FROM (
    SELECT CAST(year(day) AS SMALLINT) AS year, CAST(month(day) AS SMALLINT) AS month,
           lower(track_genre) AS genre, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           count(DISTINCT track_id) AS tracks, sum(duration_ms) / 3600000 AS listening_hours
    FROM {{loadable_plays}} LEFT JOIN {{clean_catalogue}} USING (track_id)
    GROUP BY ALL
)
WINDOW that_month AS (PARTITION BY year, month)
