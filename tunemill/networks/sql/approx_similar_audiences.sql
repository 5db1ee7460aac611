SELECT artist_a, artist_b, shared_listeners, jaccard
FROM {{shared_audiences}}
WHERE artist_a < artist_b AND least(size_a, size_b) >= 10
  AND 10 * shared_listeners >= 3 * (size_a + size_b - shared_listeners)
