SELECT CAST(year(day) AS SMALLINT) AS year, CAST(month(day) AS SMALLINT) AS month,
       coalesce(plan, 'free') AS plan_type, count(*) AS plays,
       count(DISTINCT p.user_id) AS listeners, sum(duration_ms) / 3600000 AS listening_hours,
       (count(*) FILTER (completed) * 20000 + plays) // (2 * plays) / 100 AS completion_rate
FROM {{loadable_plays}} p
ASOF LEFT JOIN (
    SELECT user_id, event_at, max(plan_type) AS plan
    FROM raw_subscriptions WHERE plan_type IS NOT NULL GROUP BY ALL
) s ON s.user_id = p.user_id AND listened_at >= event_at
GROUP BY 1, 2, 3
