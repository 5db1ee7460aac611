WITH entries AS (
    SELECT line_no,
           CASE WHEN NOT list_contains({{missing_markers}}, COLUMNS(* EXCLUDE (line_no)))
                THEN COLUMNS(* EXCLUDE (line_no)) END
    FROM chart_entries
), parsed AS (
    SELECT line_no, track, artist, release_date, released_year,
           TRY_CAST(regexp_extract(
               regexp_replace(COLUMNS('stream|view|like'), '[,\x{2212}]', '', 'g'),
               {{number_pattern}}, 1) AS DOUBLE)
    FROM entries
)
SELECT line_no, track, artist, release_date, released_year,
       CASE WHEN isfinite(COLUMNS('stream|view|like')) THEN COLUMNS('stream|view|like') END
FROM parsed
WHERE track IS NOT NULL
