WITH totals AS (
    SELECT country_code, CAST(date_trunc('week', day) AS DATE) AS week_start, track_id,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM {{loadable_plays}}
    WHERE country_code IS NOT NULL
    GROUP BY ALL
), charts AS (
    SELECT *, CAST(row_number() OVER (
               PARTITION BY country_code, week_start ORDER BY plays DESC, listeners DESC, track_id
           ) AS INTEGER) AS chart_position
    FROM totals
    QUALIFY chart_position <= 50
)
SELECT c.country_code, c.week_start, c.chart_position, c.track_id, c.plays, c.listeners,
       max(past.chart_position) FILTER (past.week_start = c.week_start - 7) AS previous_position,
       CAST(count(*) AS INTEGER) AS weeks_on_chart
FROM charts c
JOIN charts past ON past.country_code = c.country_code AND past.track_id = c.track_id
                AND past.week_start <= c.week_start
GROUP BY ALL
