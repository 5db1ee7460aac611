WITH merged AS {{catalogue_chart_merge}}
SELECT *
FROM (
    SELECT count(*) AS track_rows, count(platform_streams) AS matched_rows,
           count(DISTINCT primary_artist) AS artist_count,
           coalesce(sum(platform_streams), 0) AS total_streams
    FROM merged
) POSITIONAL JOIN (
    SELECT track_name AS top_track_name, primary_artist AS top_track_artist,
           popularity AS top_track_popularity
    FROM merged ORDER BY popularity DESC, track_id NULLS LAST LIMIT 1
) POSITIONAL JOIN (
    SELECT primary_artist AS top_artist, track_count AS top_artist_tracks,
           avg_popularity AS top_artist_avg_popularity
    FROM {{mart_artist_profile}} ORDER BY total_streams DESC, primary_artist LIMIT 1
)
