SELECT line_no, popularity, lower(artists) AS credit,
       [regexp_replace(piece, {{outer_space_and_punctuation_pattern}}, '', 'g')
        FOR piece IN string_split_regex(lower(artists), '[;,]')] AS pieces
FROM {{clean_catalogue}}
