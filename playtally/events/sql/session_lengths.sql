-- uses: flat_events
SELECT
    user_pseudo_id, event_params__ga_session_id,
    round_even((
        max(event_timestamp) FILTER (event_name NOT IN ('app_remove', 'app_update', 'app_clear_data'))
        - min(event_timestamp) FILTER (event_name = 'session_start')
    ) / 1e6 * 1000, 0) AS millis,
    round_even(millis / 1000 * 100, 0) AS centiseconds,
    min(event_datetime) AS session_start_time,
    max(event_datetime) AS session_end_time
FROM flat_events
WHERE in_session
GROUP BY user_pseudo_id, event_params__ga_session_id
