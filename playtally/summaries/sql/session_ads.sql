-- uses: by_sessions
SELECT user_pseudo_id, event_params__ga_session_id, session_duration_seconds, ads_watched_count FROM by_sessions
