SELECT s.*, coalesce(plan_type, 'free') AS plan_type
FROM (
    SELECT user_id, min(event_at) AS first_event_at, max(event_at) AS last_event_at,
           last(event_type ORDER BY
                event_at,
                list_position(['trial_start', 'premium_start', 'premium_cancel'], event_type)
                    NULLS LAST,
                event_type) AS last_event_type
    FROM raw_subscriptions
    GROUP BY user_id
) s LEFT JOIN {{latest_plans}} USING (user_id)
