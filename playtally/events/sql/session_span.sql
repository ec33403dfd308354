-- uses: processed_events
SELECT
    user_pseudo_id, event_params__ga_session_id, event_name, event_datetime, session_duration_seconds,
    session_duration_minutes
FROM processed_events
