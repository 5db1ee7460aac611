WITH RECURSIVE keyed AS MATERIALIZED (
    SELECT DISTINCT track_id,
           regexp_replace(lower(track_name), {{outer_space_pattern}}, '', 'g') || '|' ||
           regexp_replace(lower(trim(
               regexp_replace(regexp_extract(artists, '^[^;,]*'), {{outer_space_pattern}}, '', 'g'),
               '''"[]')), {{outer_space_pattern}}, '', 'g') AS match_key
    FROM {{listings_with_nulls}}
    WHERE track_id IS NOT NULL AND artists IS NOT NULL AND track_name IS NOT NULL
), reached(match_key, origin) AS (
    SELECT match_key, min(track_id) FROM keyed GROUP BY match_key
    UNION
    SELECT b.match_key, origin
    FROM reached JOIN keyed a USING (match_key) JOIN keyed b ON b.track_id = a.track_id
)
SELECT track_id, min(origin) AS song_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM keyed JOIN reached USING (match_key)
GROUP BY track_id
