-- uses: by_sessions
SELECT
    user_pseudo_id, event_params__ga_session_id, session_duration_seconds, customer_character_count, character_list,
    average_tier, average_wrong_answers
FROM by_sessions
