WITH runs(as_of, lands_from, lands_before) AS (
    VALUES (DATE '2024-04-16', TIMESTAMPTZ '-infinity', TIMESTAMPTZ '2024-04-16 00:00:00+00'),
           (DATE '2024-04-17', '2024-04-16 00:00:00+00', '2024-04-17 00:00:00+00'),
           (DATE '2024-06-01', '2024-04-17 00:00:00+00', 'infinity')
), landed AS (
    SELECT arrived.*, as_of AS run
    FROM (SELECT 'play' AS kind, *, listened_at AS instant FROM {{dated_plays}}
          UNION ALL BY NAME SELECT 'event' AS kind, *, event_at AS instant FROM {{dated_events}}
          UNION ALL BY NAME SELECT 'track' AS kind, track_id, loaded_at FROM raw_tracks) arrived
    JOIN runs ON coalesce(loaded_at, '2024-06-01') >= lands_from
             AND coalesce(loaded_at, '2024-06-01') < lands_before
), versions AS (
    SELECT artist_key, artist_id, artist_name,
           if(valid_from = DATE '2024-04-16', valid_from, DATE '2024-06-01') AS opened,
           if(is_current, DATE 'infinity', DATE '2024-06-01') AS closed
    FROM {{dim_artist_scd2_load}}
), plays AS (
    SELECT as_of, p.*, artist_key, artist_name, closed
    FROM landed p
    JOIN landed t ON t.kind = 'track' AND t.track_id = p.track_id AND t.run <= p.run
    JOIN versions v ON v.artist_id = p.artist_id AND opened <= p.run AND p.run < closed
    JOIN runs ON p.run <= as_of
    WHERE p.kind = 'play' AND year(p.day) BETWEEN 2022 AND 2025
    QUALIFY p.run = min(p.run) OVER (PARTITION BY p.user_id, p.instant)
), events AS (
    SELECT * FROM landed JOIN runs ON run <= as_of
    WHERE kind = 'event' AND year(day) BETWEEN 2022 AND 2025
    QUALIFY run = min(run) OVER (PARTITION BY user_id, instant, event_type)
), visits AS (
    SELECT *, min(date_id) OVER (PARTITION BY as_of, user_id) AS cohort FROM plays
), stored(as_of, table_name, amount) AS (
    SELECT as_of, 'dim_date', 0 FROM runs, {{calendar_days}}
    UNION ALL SELECT as_of, 'dim_artist', 0 FROM runs JOIN versions ON opened <= as_of
    UNION ALL SELECT as_of, 'dim_track', 0 FROM runs JOIN landed ON kind = 'track' AND run <= as_of
    UNION ALL SELECT as_of, 'dim_user', 0 FROM runs JOIN landed ON kind <> 'track' AND run <= as_of
              GROUP BY as_of, user_id
    UNION ALL SELECT as_of, 'fact_streams', 0 FROM plays
    UNION ALL SELECT as_of, 'fact_subscriptions', 0 FROM events
    UNION ALL SELECT as_of, 'artist_dau_mau', count(DISTINCT user_id) FROM plays
              WHERE as_of < closed GROUP BY as_of, artist_key, date_id
    UNION ALL SELECT as_of, 'user_retention', count(DISTINCT user_id) FROM visits
              WHERE date_id - cohort <= 30 GROUP BY as_of, cohort, date_id
    UNION ALL SELECT as_of, 'conversion_funnel', count(DISTINCT user_id) FROM events
              GROUP BY as_of, date_id // 100, event_type
    UNION ALL SELECT as_of, 'top_tracks', count(*) FROM plays GROUP BY as_of, track_id, artist_name
), tables AS (
    SELECT unnest(['dim_date', 'dim_artist', 'dim_track', 'dim_user', 'fact_streams',
                   'fact_subscriptions', 'artist_dau_mau', 'user_retention', 'conversion_funnel',
                   'top_tracks']) AS table_name
)
SELECT as_of, table_name, count(amount) AS row_count,
       CASE WHEN NOT regexp_matches(table_name, '^(dim|fact)_')
            THEN CAST(coalesce(sum(amount), 0) AS BIGINT) END AS control_total
FROM runs CROSS JOIN tables LEFT JOIN stored USING (as_of, table_name)
GROUP BY as_of, table_name
