SELECT *,
       lag(users) OVER (
           PARTITION BY year, month
           ORDER BY list_position(['trial_start', 'premium_start', 'premium_cancel'], event_type)
                    NULLS LAST, event_type
       ) AS prev_stage_users
FROM (
    SELECT CAST(year(day) AS SMALLINT) AS year, CAST(month(day) AS SMALLINT) AS month, event_type,
           count(DISTINCT user_id) AS users
    FROM {{dated_events}}
    WHERE year(day) BETWEEN 2022 AND 2025
    GROUP BY ALL
)
