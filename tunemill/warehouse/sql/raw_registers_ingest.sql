WITH offered AS (
    SELECT 'artists' AS register, artist_id AS record_id, artist_name AS record_name, *
    FROM (FROM raw_artists UNION ALL BY NAME FROM {{accepted_artists}})
    UNION ALL BY NAME
    SELECT 'tracks' AS register, track_id AS record_id, track_name AS record_name, *
    FROM (FROM raw_tracks UNION ALL BY NAME FROM {{accepted_tracks}})
)
SELECT register, record_id, record_name, artist_id, followers, popularity, monthly_listeners,
       verified, album_name, release_date, duration_ms, explicit,
       CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy,
       CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo,
       coalesce(timezone('UTC', CAST(delivery_date AS TIMESTAMP)), loaded_at) AS loaded_at
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY register, record_id ORDER BY delivery_date DESC NULLS LAST, line_no DESC) = 1
