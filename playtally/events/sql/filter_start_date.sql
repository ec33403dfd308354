-- uses: rows_since_start
SELECT
    table_id, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index
FROM rows_since_start
