-- uses: export_rows, param_values
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    list_name, param_key, as_text AS param_value
FROM export_rows JOIN param_values USING (file_row)
