-- uses: by_sessions
SELECT
    event_params__ga_session_id, user_pseudo_id, session_duration_seconds, passed_10_min, session_start_time
FROM by_sessions
