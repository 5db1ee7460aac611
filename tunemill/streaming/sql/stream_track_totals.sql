SELECT track_id, count(*) AS total_streams, count(*) FILTER (completed) AS completed_streams,
       (completed_streams * 20000 + total_streams) // (2 * total_streams) / 100 AS completion_rate,
       CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       min(listened_at) AS first_play, max(listened_at) AS last_play
FROM raw_streams
GROUP BY track_id
