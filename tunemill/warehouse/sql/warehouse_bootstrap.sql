SELECT * FROM (VALUES
    ('raw', 'streams', 11, (SELECT count(*) FROM raw_streams)),
    ('raw', 'artists', 7, (SELECT count(*) FROM raw_artists)),
    ('raw', 'tracks', 12, (SELECT count(*) FROM raw_tracks)),
    ('raw', 'user_subscriptions', 5, (SELECT count(*) FROM raw_subscriptions)),
    ('dw', 'dim_date', 10, 1461), ('dw', 'dim_artist', 10, 0), ('dw', 'dim_track', 12, 0),
    ('dw', 'dim_user', 7, 0), ('dw', 'fact_streams', 9, 0), ('dw', 'fact_subscriptions', 6, 0),
    ('mart', 'artist_dau_mau', 7, 0), ('mart', 'user_retention', 5, 0),
    ('mart', 'conversion_funnel', 5, 0), ('mart', 'top_tracks', 9, 0)
) AS stored(layer, table_name, column_count, row_count)
