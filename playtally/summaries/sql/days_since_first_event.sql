-- uses: flat_events, player_days
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_date, first_date, day_offset
FROM flat_events LEFT JOIN player_days USING (user_pseudo_id, event_date)
