WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS n
    FROM artist_snapshots
), walked AS (
    SELECT artist_id, n, {'n': n, 'followers': followers, 'popularity': popularity} AS kept
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT s.artist_id, s.n,
           CASE WHEN s.followers <> w.kept.followers OR s.popularity <> w.kept.popularity
                THEN {'n': s.n, 'followers': s.followers, 'popularity': s.popularity}
                ELSE w.kept END
    FROM walked w JOIN numbered s ON s.artist_id = w.artist_id AND s.n = w.n + 1
)
SELECT row_number() OVER (ORDER BY snapshot_date, artist_id) AS artist_key,
       artist_id, artist_name, followers, popularity, monthly_listeners, verified,
       snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY artist_id ORDER BY snapshot_date) - 1 AS valid_to,
       valid_to IS NULL AS is_current
FROM numbered JOIN walked USING (artist_id, n)
WHERE kept.n = n
