SELECT CAST(grouping(source, device_type, country_code) AS INTEGER) AS rolled_up,
       source, device_type, country_code, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (completed) AS completed_plays,
       (completed_plays * 20000 + plays) // (2 * plays) / 100 AS completion_rate
FROM {{loadable_plays}}
GROUP BY CUBE (source, device_type, country_code)
HAVING plays > 0
