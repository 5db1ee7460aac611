SELECT DISTINCT ON (user_id) user_id, plan_type
FROM raw_subscriptions WHERE plan_type IS NOT NULL
ORDER BY user_id, event_at DESC, plan_type DESC
