SELECT * FROM {{credit_links}} WHERE artist_a < artist_b
