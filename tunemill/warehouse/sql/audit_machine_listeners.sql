SELECT user_id, count(*) AS plays, count(DISTINCT hour) FILTER (hour_plays > 40) AS burst_hours,
       count(*) FILTER (hour_plays > 40) AS burst_plays, max(hour_plays) AS busiest_hour_plays
FROM (
    SELECT user_id, date_trunc('hour', timezone('UTC', listened_at)) AS hour,
           count(*) OVER (PARTITION BY user_id, hour) AS hour_plays
    FROM raw_streams
)
GROUP BY user_id
HAVING busiest_hour_plays > 40
