-- uses: export_rows = unique_rows, flat_events
SELECT
    user_pseudo_id,
    event_params__ga_session_id AS session_id,
    (row_number() OVER (PARTITION BY user_pseudo_id, event_params__ga_session_id ORDER BY later_loads DESC))::INT AS streak_no,
    min(event_datetime) AS start_time,
    max(event_datetime) AS end_time,
    count(*) AS failure_count,
    count(DISTINCT event_params__ad_network) AS network_count,
    arg_max_null(event_params__ad_error_code, event_no) AS last_error_code,
    later_loads > 0 AS recovered
FROM (
    SELECT
        *,
        count(*) FILTER (event_name = 'ad_loaded')
            OVER (PARTITION BY user_pseudo_id, event_params__ga_session_id ORDER BY event_no DESC) AS later_loads
    FROM flat_events WHERE in_session
)
WHERE event_name = 'ad_load_failed'
GROUP BY user_pseudo_id, event_params__ga_session_id, later_loads
HAVING count(*) >= 3
