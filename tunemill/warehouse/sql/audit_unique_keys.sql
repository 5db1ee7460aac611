SELECT rule, key_id, key_time, key_type, count(*) AS copies
FROM (
    SELECT 'subscription_event', user_id, event_at, event_type FROM raw_subscriptions
    UNION ALL SELECT 'play_user_time', user_id, listened_at, NULL FROM raw_streams
    UNION ALL SELECT 'listing_track', track_id, NULL, NULL FROM {{listings_with_nulls}}
              WHERE track_id IS NOT NULL
) AS identities(rule, key_id, key_time, key_type)
GROUP BY ALL
HAVING copies > 1
