-- uses: event_times
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, event_datetime,
    event_previous_datetime, event_first_touch_datetime, user__first_open_datetime
FROM event_times
