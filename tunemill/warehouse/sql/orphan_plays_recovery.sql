WITH tracks AS (
    SELECT track_id, min(coalesce(delivery_date, DATE '-infinity')) AS track_known
    FROM (FROM raw_tracks UNION ALL BY NAME FROM {{accepted_tracks}}) GROUP BY track_id
), artists AS (
    SELECT artist_id, min(coalesce(delivery_date, DATE '-infinity')) AS artist_known
    FROM (FROM raw_artists UNION ALL BY NAME FROM {{accepted_artists}}) GROUP BY artist_id
), judged AS (
    SELECT date_id, user_id,
           CASE WHEN track_known IS NOT NULL AND artist_known IS NOT NULL
                THEN greatest(track_known, artist_known) END AS delivery_date,
           CASE WHEN track_known IS NULL THEN 'unknown_track'
                WHEN artist_known IS NULL THEN 'unknown_artist'
                WHEN delivery_date > min(delivery_date) OVER (PARTITION BY user_id, listened_at)
                THEN 'refused' ELSE 'recovered' END AS outcome
    FROM {{dated_plays}} LEFT JOIN tracks USING (track_id) LEFT JOIN artists USING (artist_id)
    WHERE year(day) BETWEEN 2022 AND 2025
)
SELECT date_id, outcome, delivery_date, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM judged
WHERE delivery_date IS DISTINCT FROM DATE '-infinity'
GROUP BY ALL
