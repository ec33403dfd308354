-- uses: purchases
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__where_its_spent, shop_permanent_item
FROM purchases
WHERE event_params__spent_to = 'Permanent Item'
