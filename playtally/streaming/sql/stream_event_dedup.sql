SELECT DISTINCT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    make_timestamp(event_timestamp) AS event_datetime
FROM game_events
