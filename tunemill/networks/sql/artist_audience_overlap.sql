SELECT artist_a AS artist_id,
       CAST(row_number() OVER (
           PARTITION BY artist_a ORDER BY shared_listeners DESC, size_b, artist_b
       ) AS INTEGER) AS place,
       artist_b AS other_artist_id, shared_listeners, jaccard
FROM {{shared_audiences}}
QUALIFY place <= 10
