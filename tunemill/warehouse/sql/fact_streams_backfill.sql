SELECT date_id, count(*) AS facts, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (completed) AS completed_facts, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM {{loadable_plays}}
GROUP BY date_id
