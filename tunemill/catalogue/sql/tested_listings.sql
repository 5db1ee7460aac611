SELECT line_no, track_id,
       artists IS NOT NULL AND track_name IS NOT NULL AS complete,
       coalesce(lower(track_genre) IN ('hip-hop', 'uk-rap', 'grime', 'afroswing', 'trap'), false)
           AS by_genre,
       EXISTS (SELECT 1 FROM artist_roster WHERE contains(lower(artists), lower(roster_name)))
           AS by_roster
FROM {{listings_with_nulls}}
