-- uses: event_progress
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__current_question_index
FROM event_progress
