-- uses: player_days
SELECT
    day AS event_date,
    count(*) FILTER (event_date = day) AS active_1d,
    count(DISTINCT user_pseudo_id) FILTER (day - event_date < 7) AS active_7d,
    count(DISTINCT user_pseudo_id) FILTER (day - event_date < 30) AS active_30d,
    count(*) FILTER (event_date = day AND day_offset = 0) AS new_users,
    count(*) FILTER (event_date = day AND gap > 7) AS comeback_users,
    count(DISTINCT user_pseudo_id) AS users_to_date,
    active_1d / nullif(active_30d, 0) AS stickiness
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day FROM player_days)
JOIN (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_pseudo_id ORDER BY event_date) AS gap
    FROM player_days
) ON event_date <= day
GROUP BY day
