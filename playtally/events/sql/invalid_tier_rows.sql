-- uses: event_progress
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id, event_params__character_name, event_params__current_tier, event_params__current_qi,
    inherited
FROM event_progress
WHERE event_params__character_name IS NOT NULL
    AND event_params__current_qi IS NOT NULL
    AND event_params__current_tier NOT IN (1, 2, 3, 4)
