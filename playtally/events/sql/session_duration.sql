-- uses: timed_events
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__ga_session_id, session_duration_seconds, session_duration_minutes, session_duration_hours
FROM timed_events
