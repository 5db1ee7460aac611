WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT artist_id, user_id FROM {{loadable_plays}})
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, a.size AS size_a, b.size AS size_b,
       count(*) AS shared_listeners, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON b.user_id = a.user_id AND b.artist_id <> a.artist_id
GROUP BY 1, 2, 3, 4
