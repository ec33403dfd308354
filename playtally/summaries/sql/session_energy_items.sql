-- uses: by_sessions
SELECT
    user_pseudo_id, event_params__ga_session_id, session_duration_seconds, alicin_used, cauldron_used, coffee_used
FROM by_sessions
