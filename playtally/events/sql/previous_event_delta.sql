-- uses: event_times
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, time_delta
FROM event_times
