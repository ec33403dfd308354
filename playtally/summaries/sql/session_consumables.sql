-- uses: by_sessions
SELECT
    user_pseudo_id, event_params__ga_session_id, session_duration_seconds, potions_bought, incenses_bought,
    amulets_bought
FROM by_sessions
