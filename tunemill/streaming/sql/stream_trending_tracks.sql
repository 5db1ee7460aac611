WITH counted AS (
    SELECT track_id,
           timezone('UTC', time_bucket(INTERVAL 6 HOUR, timezone('UTC', listened_at))
                           - to_hours(unnest([0, 6, 12, 18]))) AS window_start
    FROM raw_streams
    WHERE loaded_at IS NULL OR epoch_us(loaded_at) - epoch_us(listened_at) <= 86400000000
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id)
            AS INTEGER) AS place,
       track_id, count(*) AS plays
FROM counted
GROUP BY window_start, track_id
QUALIFY place <= 10
