-- uses: enriched_events
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__answered_wrong
FROM enriched_events
