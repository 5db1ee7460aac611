WITH firsts AS (
    SELECT * FROM {{listings_with_nulls}}
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
), parsed AS (
    SELECT line_no, track_id, artists, album_name, track_name, explicit, track_genre,
           list_transform(
               list_transform(
                   [popularity, duration_ms, danceability, energy, loudness, speechiness,
                    acousticness, instrumentalness, liveness, valence, tempo],
                   lambda field: TRY_CAST(regexp_extract(field, {{number_pattern}}, 1) AS DOUBLE)),
               lambda number: CASE WHEN isfinite(number) THEN number END) AS n
    FROM firsts
)
SELECT line_no, track_id, artists, album_name, track_name,
       coalesce(TRY_CAST(trunc(n[1]) AS BIGINT), 0) AS popularity, n[2] / 60000 AS duration_min,
       coalesce(lower(trim(explicit, ' ')) NOT IN ('false', '0'), true) AS explicit,
       n[3] AS danceability, n[4] AS energy, n[5] AS loudness, n[6] AS speechiness,
       n[7] AS acousticness, n[8] AS instrumentalness, n[9] AS liveness, n[10] AS valence,
       n[11] AS tempo, track_genre
FROM parsed
WHERE artists IS NOT NULL AND track_name IS NOT NULL
