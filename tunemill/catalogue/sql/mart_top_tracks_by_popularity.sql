SELECT track_name, primary_artist, popularity, platform_streams, danceability, energy, valence,
       tempo, track_genre
FROM {{catalogue_chart_merge}}
ORDER BY popularity DESC, track_id NULLS LAST, platform_streams DESC NULLS LAST
LIMIT 50
