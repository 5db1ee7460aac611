WITH timed AS (
    SELECT date_id,
           coalesce(timezone('UTC', loaded_at) < day + INTERVAL 26 HOUR, false) AS punctual,
           bool_or(punctual) OVER (PARTITION BY user_id, listened_at) AS known
    FROM {{loadable_plays}}
)
SELECT date_id, count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT known) AS added,
       count(*) FILTER (known AND NOT punctual) AS refused, on_time + added AS facts
FROM timed
GROUP BY date_id
