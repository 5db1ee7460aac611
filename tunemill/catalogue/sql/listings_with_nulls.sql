SELECT line_no,
       CASE WHEN NOT list_contains({{missing_markers}}, COLUMNS(* EXCLUDE (line_no)))
            THEN COLUMNS(* EXCLUDE (line_no)) END
FROM track_listings
