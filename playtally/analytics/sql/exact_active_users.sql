-- uses: flat_events
SELECT DISTINCT
    geo__country AS country,
    event_date,
    count(*) OVER (days RANGE CURRENT ROW) AS event_count,
    count(DISTINCT user_pseudo_id) OVER (days RANGE CURRENT ROW) AS active_1d,
    count(DISTINCT user_pseudo_id) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS active_7d,
    count(DISTINCT user_pseudo_id) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS active_30d
FROM flat_events
WHERE user_pseudo_id IS NOT NULL
WINDOW days AS (PARTITION BY geo__country ORDER BY event_date)
