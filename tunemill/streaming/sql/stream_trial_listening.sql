SELECT t.user_id, trial_at, count(stream_id) AS plays,
       count(*) FILTER (completed) AS completed_plays, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM (
    SELECT DISTINCT user_id, event_at AS trial_at
    FROM raw_subscriptions WHERE event_type = 'trial_start'
) t
LEFT JOIN raw_streams p
    ON p.user_id = t.user_id AND listened_at >= trial_at
   AND listened_at < trial_at + INTERVAL 168 HOUR
GROUP BY t.user_id, trial_at
