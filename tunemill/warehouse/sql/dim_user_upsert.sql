WITH seen AS (
    SELECT user_id, min(day) AS first_seen_date, max(day) AS last_seen_date,
           coalesce(min(loaded_at) >= TIMESTAMPTZ '2024-03-01 00:00:00+00', true) AS second_load
    FROM (FROM {{dated_plays}} UNION ALL BY NAME FROM {{dated_events}})
    GROUP BY user_id
), latest_play AS (
    SELECT * FROM raw_streams
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, stream_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY second_load, user_id) AS user_key, user_id, country_code,
       device_type, coalesce(plan_type, 'free') AS plan_type, first_seen_date, last_seen_date
FROM seen LEFT JOIN latest_play USING (user_id) LEFT JOIN {{latest_plans}} USING (user_id)
