-- uses: flat_events, enriched_events
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    CASE WHEN has_character THEN event_params__character_name END AS event_params__character_name,
    event_params__menu_name, event_params__mini_game_name, event_params__mini_game_ri, event_params__currency_name
FROM enriched_events
JOIN (SELECT event_no, event_params__character_name IS NOT NULL AS has_character FROM flat_events) USING (event_no)
