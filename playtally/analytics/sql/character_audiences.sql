-- uses: flat_events
SELECT coalesce(label, event_params__character_name) AS name, list(DISTINCT user_pseudo_id) AS players
FROM flat_events
LEFT JOIN value_labels ON field_name = 'character_name' AND raw_value = event_params__character_name
WHERE event_name = 'question_started' AND user_pseudo_id IS NOT NULL AND name IS NOT NULL
GROUP BY name
