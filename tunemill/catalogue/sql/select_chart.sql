SELECT line_no, track AS track_name,
       trim(regexp_replace(regexp_extract(artist, '^[^;,]*'), {{outer_space_pattern}}, '', 'g'),
            '''"[]') AS primary_artist,
       platform_streams, release_date,
       TRY_CAST(regexp_extract(released_year, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS released_year
FROM {{clean_chart}}
WHERE EXISTS (SELECT 1 FROM artist_roster WHERE contains(lower(artist), lower(roster_name)))
