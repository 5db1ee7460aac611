SELECT *, rank() OVER (ORDER BY chart_streams DESC) AS chart_rank,
       rank() OVER (ORDER BY plays DESC) AS play_rank
FROM (
    SELECT track_id, primary_artist, max(platform_streams) AS chart_streams,
           (SELECT count(*) FROM {{loadable_plays}} p WHERE p.track_id = m.track_id) AS plays
    FROM {{catalogue_chart_merge}} m
    WHERE track_id IS NOT NULL AND platform_streams IS NOT NULL
    GROUP BY track_id, primary_artist
)
