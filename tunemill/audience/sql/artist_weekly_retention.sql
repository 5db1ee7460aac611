WITH visits AS (
    SELECT artist_id, user_id, CAST(date_trunc('week', day) AS DATE) AS week,
           min(week) OVER (PARTITION BY artist_id, user_id) AS cohort_week
    FROM {{loadable_plays}}
)
SELECT DISTINCT artist_id, cohort_week,
       CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since_first,
       count(DISTINCT user_id) OVER (PARTITION BY artist_id, cohort_week, week) AS retained_users,
       count(DISTINCT user_id) OVER (PARTITION BY artist_id, cohort_week) AS cohort_size,
       (retained_users * 20000 + cohort_size) // (2 * cohort_size) / 100 AS retention_rate
FROM visits
