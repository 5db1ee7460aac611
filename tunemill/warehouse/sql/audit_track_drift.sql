WITH sides AS (
    SELECT track_id, listed, registered
    FROM {{clean_catalogue}} listed JOIN raw_tracks registered USING (track_id)
), texts AS (
    SELECT track_id, unnest(['track_name', 'album_name']) AS field,
           unnest([listed.track_name, listed.album_name]) AS ours,
           unnest([registered.track_name, registered.album_name]) AS theirs
    FROM sides
), numbers AS (
    SELECT track_id, unnest(['duration_ms', 'danceability', 'energy', 'valence', 'tempo']) AS field,
           unnest([listed.duration_min * 60000 - registered.duration_ms,
                   listed.danceability - registered.danceability, listed.energy - registered.energy,
                   listed.valence - registered.valence,
                   listed.tempo - registered.tempo]) AS difference,
           unnest([1, 0.001, 0.001, 0.001, 0.01]) AS step
    FROM sides
)
SELECT track_id, field, difference FROM numbers WHERE abs(difference) > step
UNION ALL
SELECT track_id, field, NULL FROM texts
WHERE regexp_replace(lower(ours), {{outer_space_pattern}}, '', 'g')
      <> regexp_replace(lower(theirs), {{outer_space_pattern}}, '', 'g')
