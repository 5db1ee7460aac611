WITH parsed AS (
    SELECT *,
           regexp_extract(
               listened_at,
               '^(\d{4}-\d\d-\d\d[T ](\d\d):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['wall', 'hour', 'sign', 'hours', 'minutes']) AS part,
           coalesce(TRY_CAST(part['sign'] || part['hours'] AS INTEGER) * 60
                    + TRY_CAST(part['sign'] || part['minutes'] AS INTEGER), 0) AS ahead,
           CASE WHEN part['hour'] < '24' AND part['wall'] >= '0001' AND abs(ahead) <= 18 * 60
                THEN timezone('UTC', TRY_CAST(part['wall'] AS TIMESTAMP) - to_minutes(ahead))
           END AS instant,
           TRY_CAST(regexp_extract(duration_ms, '^[+-]?[0-9]+$') AS INTEGER) AS duration,
           CASE WHEN lower(completed) IN ('true', 't', 'yes', '1') THEN true
                WHEN lower(completed) IN ('false', 'f', 'no', '0') THEN false END AS flag
    FROM play_inbox
)
SELECT line_no,
       (SELECT coalesce(max(stream_id), 0) FROM raw_streams) + row_number() OVER (ORDER BY line_no)
           AS stream_id,
       user_id, track_id, artist_id, instant AS listened_at, duration AS duration_ms,
       flag AS completed, source, country_code, device_type,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS loaded_at
FROM parsed p
WHERE length(user_id) <= 64 AND length(track_id) <= 64 AND length(artist_id) <= 64
  AND instant IS NOT NULL
  AND (p.duration_ms IS NULL OR duration IS NOT NULL) AND (p.completed IS NULL OR flag IS NOT NULL)
  AND coalesce(length(source), 0) <= 32 AND coalesce(length(country_code), 0) <= 2
  AND coalesce(length(device_type), 0) <= 16
