-- uses: flat_events
SELECT user_pseudo_id, event_params__spent_to AS item, min(event_timestamp) AS first_bought
FROM flat_events
WHERE event_name = 'spend_virtual_currency'
    AND event_params__where_its_spent = 'shop'
    AND user_pseudo_id IS NOT NULL
    AND event_params__spent_to IS NOT NULL
GROUP BY ALL
