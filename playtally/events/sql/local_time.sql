-- uses: event_times
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, ts_local_time, ts_hour
FROM event_times
