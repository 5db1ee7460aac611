SELECT roster_name, count(line_no) AS matched_tracks,
       count(*) FILTER (pieces[1] = lower(roster_name)) AS as_lead,
       count(*) FILTER (pieces[1] <> lower(roster_name)
                        AND list_contains(pieces, lower(roster_name))) AS as_guest,
       matched_tracks - as_lead - as_guest AS substring_only
FROM artist_roster
LEFT JOIN {{catalogue_credits}} ON contains(credit, lower(roster_name))
GROUP BY roster_name
