SELECT v.artist_id, valid_from, valid_to, followers, popularity, count(stream_id) AS plays,
       count(DISTINCT user_id) AS listeners, sum(duration_ms) / 3600000 AS listening_hours
FROM {{dim_artist_history_replay}} v
LEFT JOIN {{dated_plays}} p
    ON p.artist_id = v.artist_id AND day BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL
