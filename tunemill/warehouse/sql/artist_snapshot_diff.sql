SELECT artist_id,
       CASE WHEN o.artist_name IS NULL THEN 'new'
            WHEN n.artist_name IS NULL THEN 'vanished'
            WHEN o.followers <> n.followers OR o.popularity <> n.popularity THEN 'changed'
            WHEN (o.artist_name, o.followers, o.popularity, o.monthly_listeners, o.verified)
                 IS DISTINCT FROM
                 (n.artist_name, n.followers, n.popularity, n.monthly_listeners, n.verified)
                 THEN 'untracked_change'
            ELSE 'unchanged' END AS status,
       o.followers AS old_followers, n.followers AS new_followers,
       o.popularity AS old_popularity, n.popularity AS new_popularity
FROM (SELECT * FROM artist_snapshots WHERE snapshot_date = DATE '2024-04-16') o
FULL JOIN raw_artists n USING (artist_id)
