SELECT *, CAST(timezone('UTC', listened_at) AS DATE) AS day,
       CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id
FROM raw_streams
