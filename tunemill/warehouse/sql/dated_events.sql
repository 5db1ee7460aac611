SELECT *, CAST(timezone('UTC', event_at) AS DATE) AS day,
       CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id
FROM raw_subscriptions
