SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    app_version,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'app_exception') AS exception_count,
    count(*) FILTER (event_name = 'ad_load_failed') AS ad_failure_count,
    (exception_count + ad_failure_count) / event_count AS error_share
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(event_timestamp)) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        app_info.version AS app_version,
        event_name
    FROM game_events
)
GROUP BY window_start, app_version
HAVING exception_count + ad_failure_count >= 3 AND (exception_count + ad_failure_count) * 50 >= event_count
