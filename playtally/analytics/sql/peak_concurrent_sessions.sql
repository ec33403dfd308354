-- uses: flat_events
WITH
spans AS (
    SELECT min(event_datetime) AS opens, max(event_datetime) AS closes
    FROM flat_events
    WHERE in_session AND event_name NOT IN ('app_remove', 'app_update', 'app_clear_data')
    GROUP BY user_pseudo_id, event_params__ga_session_id
),
by_hour AS (SELECT *, unnest(generate_series(date_trunc('hour', opens), closes, INTERVAL 1 HOUR)) AS hour_start FROM spans)
SELECT hour_start, count(*) AS open_sessions, count(*) FILTER (peak_time BETWEEN opens AND closes) AS peak_sessions, peak_time
FROM (SELECT DISTINCT hour_start, greatest(opens, hour_start) AS peak_time FROM by_hour)
JOIN by_hour USING (hour_start)
GROUP BY hour_start, peak_time
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_sessions DESC, peak_time) = 1
