-- uses: export_rows = rows_with_late_events, flat_events, by_sessions
SELECT
    by_sessions.*,
    CASE WHEN NOT has_late THEN 'unchanged' WHEN earlier_millis > 15000 THEN 'updated' ELSE 'inserted' END AS refresh_action
FROM by_sessions
JOIN (
    SELECT
        user_pseudo_id, event_params__ga_session_id,
        bool_or(file_row < 0) AS has_late,
        round_even((
            max(event_timestamp) FILTER (file_row > 0 AND event_name NOT IN ('app_remove', 'app_update', 'app_clear_data'))
            - min(event_timestamp) FILTER (file_row > 0 AND event_name = 'session_start')
        ) / 1e6 * 1000, 0) AS earlier_millis
    FROM flat_events GROUP BY ALL
) USING (user_pseudo_id, event_params__ga_session_id)
