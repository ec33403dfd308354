-- uses: by_sessions
SELECT
    user_pseudo_id, event_params__ga_session_id, session_duration_seconds, last_event_name, last_event_time
FROM by_sessions
