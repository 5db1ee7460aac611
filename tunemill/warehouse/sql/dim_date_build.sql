SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(month(full_date) AS SMALLINT) AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name,
       CAST(week(full_date) AS SMALLINT) AS week,
       CAST(dayofweek(full_date) AS SMALLINT) AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name, isodow(full_date) >= 6 AS is_weekend,
       count(stream_id) AS plays
FROM {{calendar_days}} LEFT JOIN {{dated_plays}} ON day = full_date
GROUP BY full_date
