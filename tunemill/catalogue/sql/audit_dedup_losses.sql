WITH listings AS (
    SELECT *, complete AND (by_genre OR by_roster) AS qualifies
    FROM {{tested_listings}} WHERE track_id IS NOT NULL
)
SELECT track_id, line_no AS first_line_no,
       min(line_no) FILTER (qualifies) OVER track AS qualifying_line_no,
       count(*) OVER track AS listings,
       CASE WHEN complete THEN 'not_selected' ELSE 'incomplete' END AS reason
FROM listings
WINDOW track AS (PARTITION BY track_id)
QUALIFY line_no = min(line_no) OVER track AND NOT qualifies AND qualifying_line_no IS NOT NULL
