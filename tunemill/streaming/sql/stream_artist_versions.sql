WITH opened AS (
    SELECT *, (artist_name, followers, popularity, monthly_listeners, verified) AS attributes
    FROM artist_snapshots
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY artist_id ORDER BY snapshot_date)
)
SELECT row_number() OVER (ORDER BY snapshot_date, artist_id) AS artist_key,
       artist_id, artist_name, followers, popularity, monthly_listeners, verified,
       snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY artist_id ORDER BY snapshot_date) - 1 AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
