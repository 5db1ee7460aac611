WITH judged AS (
    SELECT p.*, t.artist_id AS track_artist_id,
           CASE WHEN year(day) NOT BETWEEN 2022 AND 2025 THEN 'outside'
                WHEN t.track_id IS NULL THEN 'no track'
                WHEN p.artist_id NOT IN (SELECT artist_id FROM raw_artists) THEN 'no artist'
                ELSE 'loads' END AS verdict
    FROM {{dated_plays}} p LEFT JOIN raw_tracks t ON t.track_id = p.track_id
)
SELECT day AS play_date, count(*) AS raw_rows,
       count(*) FILTER (verdict = 'outside') AS outside_calendar,
       count(*) FILTER (verdict = 'no track') AS unknown_track,
       count(*) FILTER (verdict = 'no artist') AS unknown_artist,
       count(*) FILTER (verdict = 'loads') AS loadable,
       loadable - count(DISTINCT (user_id, listened_at)) FILTER (verdict = 'loads') AS repeated,
       count(*) FILTER (
           verdict = 'loads' AND epoch_us(loaded_at) - epoch_us(listened_at) > 86400000000
       ) AS late,
       count(*) FILTER (verdict = 'loads' AND artist_id <> track_artist_id) AS artist_mismatch
FROM judged
GROUP BY day
