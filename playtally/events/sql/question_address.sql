-- uses: event_progress
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, question_address
FROM event_progress
