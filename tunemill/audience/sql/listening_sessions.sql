WITH marked AS (
    SELECT *, epoch_us(listened_at) - lag(epoch_us(listened_at)) OVER in_order > 1800000000 AS opens
    FROM raw_streams
    WINDOW in_order AS (PARTITION BY user_id ORDER BY listened_at, stream_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS session_no
    FROM marked
    WINDOW in_order AS (PARTITION BY user_id ORDER BY listened_at, stream_id)
)
SELECT user_id, min(listened_at) AS session_start, max(listened_at) AS last_play_at,
       count(*) AS plays, count(*) FILTER (completed) AS completed_plays,
       count(DISTINCT artist_id) AS artists, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       first(source ORDER BY listened_at, stream_id) AS entry_source
FROM numbered
GROUP BY user_id, session_no
