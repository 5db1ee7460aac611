SELECT match_key, track_rows, chart_rows, track_rows * chart_rows AS merged_rows, chart_streams,
       chart_streams * (track_rows - 1) AS overcounted_streams
FROM (SELECT match_key, count(*) AS track_rows FROM {{keyed_tracks}} GROUP BY match_key)
JOIN (
    SELECT match_key, count(*) AS chart_rows, coalesce(sum(platform_streams), 0) AS chart_streams
    FROM {{keyed_chart}} GROUP BY match_key
) USING (match_key)
WHERE track_rows * chart_rows > 1
