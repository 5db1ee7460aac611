WITH heard AS {{loadable_plays}}
SELECT a.artist_id, artist_name, followers, count(stream_id) AS plays,
       count(DISTINCT user_id) AS listeners,
       (SELECT count(*) FROM (
            SELECT user_id FROM heard WHERE artist_id = a.artist_id
            GROUP BY user_id HAVING count(DISTINCT day) > 1)) AS repeat_listeners,
       sum(duration_ms) / 3600000 AS listening_hours,
       (count(*) FILTER (completed) * 20000 + plays) // nullif(2 * plays, 0) / 100
           AS completion_rate,
       (SELECT track_id FROM heard WHERE artist_id = a.artist_id
        GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 1) AS top_track_id,
       (SELECT country_code FROM heard WHERE artist_id = a.artist_id AND country_code IS NOT NULL
        GROUP BY country_code ORDER BY count(*) DESC, country_code LIMIT 1) AS top_country
FROM raw_artists a LEFT JOIN heard p ON p.artist_id = a.artist_id
GROUP BY a.artist_id, artist_name, followers
