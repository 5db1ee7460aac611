WITH active AS (
    SELECT DISTINCT artist_id, user_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
           month_start = min(month_start) OVER (PARTITION BY artist_id, user_id) AS is_first
    FROM {{loadable_plays}}
), a_month_later AS (
    SELECT artist_id, user_id, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start,
           true AS was_active
    FROM active
)
SELECT artist_id, month_start, count(is_first) AS mau, count(*) FILTER (is_first) AS new_listeners,
       count(is_first) FILTER (was_active) AS retained, mau - new_listeners - retained AS returned,
       count(*) FILTER (is_first IS NULL) AS lapsed
FROM active FULL JOIN a_month_later USING (artist_id, user_id, month_start)
WHERE month_start <= (SELECT max(month_start) FROM active)
GROUP BY artist_id, month_start
