-- uses: export_rows = unique_rows, enriched_events
SELECT
    user_pseudo_id, event_timestamp, event_bundle_sequence_id, batch_event_index, event_date, question_address,
    event_params__answered_wrong > 0 AS missed
FROM enriched_events
WHERE event_name = 'Question Completed' AND user_pseudo_id IS NOT NULL AND question_address IS NOT NULL
