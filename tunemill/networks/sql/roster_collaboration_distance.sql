WITH RECURSIVE links AS MATERIALIZED {{credit_links}},
reached(artist, hops, nearest_roster) USING KEY (artist) AS (
    SELECT DISTINCT artist_a, 0, artist_a FROM links
    WHERE artist_a IN (SELECT lower(roster_name) FROM artist_roster)
    UNION ALL
    SELECT artist_b, min(hops) + 1, min(nearest_roster)
    FROM reached JOIN links ON artist_a = artist
    WHERE artist_b NOT IN (SELECT artist FROM recurring.reached)
    GROUP BY artist_b
)
SELECT artist, hops, nearest_roster
FROM (SELECT DISTINCT artist_a AS artist FROM links) LEFT JOIN reached USING (artist)
