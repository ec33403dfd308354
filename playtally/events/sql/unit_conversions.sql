-- uses: event_times
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    device__time_zone_offset_hours, event_params__engagement_time_seconds, event_server_delay_seconds,
    event_params__time_spent_seconds
FROM event_times
