SELECT DISTINCT artist_id, day AS play_date,
       count(DISTINCT user_id) OVER (PARTITION BY artist_id, day) AS listeners_1d,
       count(DISTINCT user_id) OVER (in_order RANGE INTERVAL 6 DAY PRECEDING) AS listeners_7d,
       count(DISTINCT user_id) OVER (in_order RANGE INTERVAL 29 DAY PRECEDING) AS listeners_30d
FROM {{loadable_plays}}
WINDOW in_order AS (PARTITION BY artist_id ORDER BY day)
