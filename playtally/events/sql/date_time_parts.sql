-- uses: event_times
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, event_date,
    event_time, event_previous_date, event_previous_time, event_first_touch_date, event_first_touch_time,
    user__first_open_date, user__first_open_time
FROM event_times
