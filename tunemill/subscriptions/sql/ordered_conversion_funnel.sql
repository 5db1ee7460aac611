WITH trials AS (
    SELECT user_id, min(event_at) AS trial_at
    FROM raw_subscriptions WHERE event_type = 'trial_start' GROUP BY user_id
), conversions AS (
    SELECT *, (SELECT min(event_at) FROM raw_subscriptions
               WHERE user_id = t.user_id AND event_type = 'premium_start'
                 AND event_at BETWEEN trial_at AND trial_at + INTERVAL 720 HOUR) AS converted_at
    FROM trials t
), outcomes AS (
    SELECT *, EXISTS (SELECT 1 FROM raw_subscriptions
                      WHERE user_id = c.user_id AND event_type = 'premium_cancel'
                        AND event_at >= converted_at) AS cancelled
    FROM conversions c
)
SELECT CAST(date_trunc('month', timezone('UTC', trial_at)) AS DATE) AS trial_month,
       count(*) AS trial_users, count(converted_at) AS converted_users,
       count(*) FILTER (cancelled) AS cancelled_users,
       (converted_users * 20000 + trial_users) // (2 * trial_users) / 100 AS conversion_rate,
       avg(epoch_us(converted_at) - epoch_us(trial_at)) / 86400e6 AS avg_days_to_convert
FROM outcomes
GROUP BY trial_month
