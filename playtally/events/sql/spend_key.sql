-- uses: purchases
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__where_its_spent
FROM purchases
WHERE event_params__spent_to = 'Key'
