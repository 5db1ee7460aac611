SELECT t.* EXCLUDE (title, artist, match_key), c.platform_streams, c.release_date
FROM {{keyed_tracks}} t
LEFT JOIN {{keyed_chart}} c ON c.match_key = t.match_key
