WITH landed AS (
    SELECT *, coalesce(loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00', true) AS second_load
    FROM {{dated_events}}
    WHERE year(day) BETWEEN 2022 AND 2025
    QUALIFY second_load = min(second_load) OVER (PARTITION BY user_id, event_at, event_type)
)
SELECT row_number() OVER (
           ORDER BY second_load, event_at, user_id, event_type, plan_type NULLS FIRST
       ) AS sub_key,
       date_id, user_id, event_type, plan_type, event_at
FROM landed
