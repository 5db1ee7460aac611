SELECT artist, count(*) AS songs, sum(highest) AS chart_plays, sum(merged) AS merged_plays
FROM (
    SELECT t.artist, max(platform_streams) AS highest, sum(platform_streams) AS merged
    FROM {{keyed_tracks}} t JOIN {{keyed_chart}} USING (match_key)
    WHERE platform_streams IS NOT NULL
    GROUP BY t.artist, match_key
)
GROUP BY artist
