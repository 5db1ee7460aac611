WITH periods AS (
    SELECT CAST(timezone('UTC', started_at) AS DATE) AS first_day,
           coalesce(CAST(timezone('UTC', ended_at) AS DATE), 'infinity') AS last_day
    FROM {{paid_subscription_periods}}
)
SELECT full_date, count(*) FILTER (first_day = full_date) AS started,
       count(*) FILTER (last_day = full_date) AS ended,
       count(*) FILTER (last_day > full_date) AS paying,
       count(*) FILTER (last_day = full_date AND first_day < full_date) AS churned,
       (churned * 20000 + count(*) FILTER (first_day < full_date))
           // nullif(2 * count(*) FILTER (first_day < full_date), 0) / 100 AS churn_rate
FROM {{calendar_days}} LEFT JOIN periods ON full_date BETWEEN first_day AND last_day
GROUP BY full_date
