-- uses: event_progress
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id, event_params__character_name, event_params__current_tier, event_params__current_qi
FROM event_progress
