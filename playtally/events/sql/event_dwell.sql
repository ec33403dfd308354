-- uses: timed_events
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id, event_duration_seconds
FROM timed_events
