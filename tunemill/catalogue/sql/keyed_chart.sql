SELECT *,
       regexp_replace(lower(track_name), {{outer_space_pattern}}, '', 'g') AS title,
       regexp_replace(lower(primary_artist), {{outer_space_pattern}}, '', 'g') AS artist,
       title || '|' || artist AS match_key
FROM {{select_chart}}
