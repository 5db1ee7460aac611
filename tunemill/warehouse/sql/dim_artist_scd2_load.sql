WITH opened AS (
    SELECT *, snapshot_date AS valid_from
    FROM artist_snapshots WHERE snapshot_date = DATE '2024-04-16'
    UNION ALL BY NAME
    SELECT a.*, DATE '2024-05-01' AS valid_from
    FROM raw_artists a JOIN {{artist_snapshot_diff}} USING (artist_id)
    WHERE status IN ('new', 'changed')
)
SELECT row_number() OVER (ORDER BY valid_from, artist_id) AS artist_key,
       artist_id, artist_name, followers, popularity, monthly_listeners, verified, valid_from,
       lead(valid_from) OVER (PARTITION BY artist_id ORDER BY valid_from) - 1 AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
