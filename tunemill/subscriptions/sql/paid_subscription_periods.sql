WITH starts AS (
    SELECT user_id, event_at AS started_at, max(plan_type) AS plan_type
    FROM raw_subscriptions WHERE event_type = 'premium_start' GROUP BY ALL
), ends AS (
    SELECT user_id, event_at AS ended_at, max(event_type) AS end_reason
    FROM raw_subscriptions WHERE event_type IN ('premium_cancel', 'downgrade') GROUP BY ALL
)
-- Of the starts that the same event ends, only the first opens a period.
SELECT s.user_id, started_at, ended_at, end_reason, plan_type
FROM starts s ASOF LEFT JOIN ends e ON e.user_id = s.user_id AND started_at <= ended_at
QUALIFY started_at = min(started_at) OVER (PARTITION BY s.user_id, ended_at)
