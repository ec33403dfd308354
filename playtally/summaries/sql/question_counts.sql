-- uses: enriched_events
SELECT
    question_address, event_params__character_name, event_params__current_tier, event_params__current_question_index,
    event_params__ga_session_id,
    count(*) FILTER (event_name = 'Question Started') AS question_started,
    count(*) FILTER (shop_consumable_item = 'Potion') AS potions_bought,
    count(*) FILTER (shop_consumable_item = 'Incense') AS incense_bought,
    count(*) FILTER (shop_consumable_item = 'Amulet') AS amulet_bought,
    count(*) FILTER (event_params__spent_to = 'AliCin') AS alicin_used,
    count(*) FILTER (event_params__spent_to = 'Coffee') AS coffee_used,
    count(*) FILTER (event_params__spent_to = 'Cauldron') AS cauldron_used,
    count(*) FILTER (event_name = 'Menu Opened' AND event_params__menu_name = 'Scroll Menu') AS scroll_opened,
    count(*) FILTER (event_name = 'Question Completed') AS answered_correct,
    coalesce(sum(event_params__answered_wrong), 0)::BIGINT AS answered_wrong,
    count(*) FILTER (event_name = 'Ad Rewarded') AS ads_watched
FROM enriched_events
WHERE question_address IS NOT NULL AND event_params__ga_session_id IS NOT NULL
GROUP BY ALL
