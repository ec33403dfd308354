-- uses: by_sessions
SELECT
    user_pseudo_id, event_params__ga_session_id, session_duration_seconds, wheel_impression, wheel_skips,
    wheel_spins
FROM by_sessions
