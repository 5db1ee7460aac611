SELECT CAST(timezone('Europe/London', listened_at) AS DATE) AS load_date, date_id,
       count(*) AS facts, count(DISTINCT user_id) AS listeners,
       min(listened_at) AS first_play, max(listened_at) AS last_play
FROM {{loadable_plays}}
WHERE load_date IN (DATE '2024-03-31', DATE '2024-04-01')
GROUP BY load_date, date_id
