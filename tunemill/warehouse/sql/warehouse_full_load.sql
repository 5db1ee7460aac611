SELECT table_name, row_count, CAST(control_total AS BIGINT) AS control_total
FROM (
    SELECT 'dim_date', count(*), NULL FROM {{calendar_days}}
    UNION ALL SELECT 'dim_artist', count(*), NULL FROM raw_artists
    UNION ALL SELECT 'dim_track', count(*), NULL FROM raw_tracks
    UNION ALL SELECT 'dim_user', count(*), NULL FROM {{dim_user_upsert}}
    UNION ALL SELECT 'fact_streams', count(*), NULL FROM {{loadable_plays}}
    UNION ALL SELECT 'fact_subscriptions', count(*), NULL
              FROM {{dated_events}} WHERE year(day) BETWEEN 2022 AND 2025
    UNION ALL SELECT 'artist_dau_mau', count(*), coalesce(sum(dau), 0)
              FROM {{mart_artist_dau_mau}}
    UNION ALL SELECT 'user_retention', count(*), coalesce(sum(retained_users), 0)
              FROM {{mart_user_retention}}
    UNION ALL SELECT 'conversion_funnel', count(*), coalesce(sum(users), 0)
              FROM {{mart_conversion_funnel}}
    UNION ALL SELECT 'top_tracks', count(*), coalesce(sum(total_streams), 0)
              FROM {{mart_top_tracks_by_plays}}
) AS stored(table_name, row_count, control_total)
