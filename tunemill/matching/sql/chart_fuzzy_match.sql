WITH tracks AS {{keyed_tracks}}, pairs AS (
    -- levenshtein counts bytes, so each pair's characters are first mapped to one byte each.
    SELECT line_no, c.track_name AS chart_title, track_id, t.track_name,
           array_to_string(list_distinct(string_split(c.title || t.title, '')), '') AS used,
           array_to_string([chr(CAST(n AS INTEGER)) FOR n IN range(1, length(used) + 1)], '')
               AS plain,
           levenshtein(translate(c.title, used, plain), translate(t.title, used, plain)) AS edits
    FROM {{keyed_chart}} c
    JOIN tracks t ON t.artist = c.artist AND abs(length(c.title) - length(t.title)) <= 2
    WHERE track_id IS NOT NULL AND c.match_key NOT IN (SELECT match_key FROM tracks)
)
SELECT line_no, chart_title, track_id, track_name, CAST(edits AS INTEGER) AS edits,
       count(*) OVER (PARTITION BY line_no) AS candidates
FROM pairs
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY edits, track_id) = 1
