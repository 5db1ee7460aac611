WITH marts(name, column_count, row_count) AS (
    SELECT 'mart_top_tracks', 9, count(*) FROM {{mart_top_tracks_by_popularity}}
    UNION ALL SELECT 'mart_artist_profile', 8, count(*) FROM {{mart_artist_profile}}
    UNION ALL SELECT 'mart_genre_profile', 5, count(*) FROM {{mart_genre_profile}}
    UNION ALL SELECT 'mart_explicit_analysis', 4, count(*) FROM {{mart_explicit_analysis}}
), merged AS {{catalogue_chart_merge}}
SELECT 'csv' AS kind, 'stage' AS name, 17 AS column_count, count(*) AS row_count FROM merged
UNION ALL SELECT 'table', 'dim_tracks', 17, count(*) FROM merged
UNION ALL SELECT 'csv', * FROM marts WHERE row_count > 0
UNION ALL SELECT 'table', * FROM marts WHERE row_count > 0
