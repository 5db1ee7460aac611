SELECT rule, missing_value, count(*) AS row_count
FROM (
    SELECT 'play_track', track_id FROM raw_streams ANTI JOIN raw_tracks USING (track_id)
    UNION ALL
    SELECT 'play_artist', artist_id FROM raw_streams ANTI JOIN raw_artists USING (artist_id)
    UNION ALL
    SELECT 'track_artist', artist_id FROM raw_tracks ANTI JOIN raw_artists USING (artist_id)
    UNION ALL
    SELECT 'play_date', strftime(day, '%Y-%m-%d') FROM {{dated_plays}}
    WHERE year(day) NOT BETWEEN 2022 AND 2025
    UNION ALL
    SELECT 'subscription_date', strftime(day, '%Y-%m-%d') FROM {{dated_events}}
    WHERE year(day) NOT BETWEEN 2022 AND 2025
) AS orphans(rule, missing_value)
GROUP BY ALL
