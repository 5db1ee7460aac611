WITH visits AS (
    SELECT user_id, min(date_id) OVER listener AS cohort_date_id,
           CAST(date_id - cohort_date_id AS INTEGER) AS days_since_first
    FROM {{loadable_plays}}
    WINDOW listener AS (PARTITION BY user_id)
)
SELECT DISTINCT cohort_date_id, days_since_first,
       count(DISTINCT user_id) OVER (PARTITION BY cohort_date_id, days_since_first)
           AS retained_users,
       count(DISTINCT user_id) OVER (PARTITION BY cohort_date_id) AS cohort_size,
       (retained_users * 20000 + cohort_size) // (2 * cohort_size) / 100 AS retention_rate
FROM visits
WHERE days_since_first <= 30
