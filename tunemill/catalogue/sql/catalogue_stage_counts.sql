WITH firsts AS (
    SELECT * FROM {{tested_listings}} QUALIFY line_no = min(line_no) OVER (PARTITION BY track_id)
), merged AS {{catalogue_chart_merge}}
SELECT 'tracks_read' AS stage, count(*) AS row_count FROM track_listings
UNION ALL SELECT 'tracks_duplicate', count(*) FROM track_listings ANTI JOIN firsts USING (line_no)
UNION ALL SELECT 'tracks_cleaned', count(*) FROM {{clean_catalogue}}
UNION ALL SELECT 'tracks_by_genre', count(*) FROM firsts WHERE complete AND by_genre
UNION ALL SELECT 'tracks_by_roster', count(*) FROM firsts WHERE complete AND by_roster
UNION ALL SELECT 'tracks_selected', count(*) FROM {{select_catalogue}}
UNION ALL SELECT 'chart_read', count(*) FROM chart_entries
UNION ALL SELECT 'chart_cleaned', count(*) FROM {{clean_chart}}
UNION ALL SELECT 'chart_selected', count(*) FROM {{select_chart}}
UNION ALL SELECT 'merged', count(*) FROM merged
UNION ALL SELECT 'merged_with_plays', count(platform_streams) FROM merged
