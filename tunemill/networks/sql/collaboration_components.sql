WITH RECURSIVE links AS MATERIALIZED {{credit_links}}, reached(artist, origin) AS (
    SELECT artist_a, artist_a FROM links GROUP BY artist_a HAVING artist_a = min(artist_b)
    UNION
    SELECT artist_b, origin FROM reached JOIN links ON artist_a = artist AND origin < artist_b
)
SELECT artist, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY artist
