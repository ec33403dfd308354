-- uses: processed_events
SELECT
    user_pseudo_id, event_params__ga_session_id,
    count(*) FILTER (event_params__spent_to = coalesce(terms['alicin_name'], 'AliCin')) AS alicin_used,
    count(*) FILTER (event_params__spent_to = coalesce(terms['coffee_name'], 'Coffee')) AS coffee_used,
    count(*) FILTER (event_params__spent_to = coalesce(terms['cauldron_name'], 'Cauldron')) AS cauldron_used,
    count(*) FILTER (consumable = coalesce(terms['potion_name'], 'Potion')) AS potions_bought,
    count(*) FILTER (consumable = coalesce(terms['incense_name'], 'Incense')) AS incenses_bought,
    count(*) FILTER (consumable = coalesce(terms['amulet_name'], 'Amulet')) AS amulets_bought,
    count(*) FILTER (
        event_name = 'Menu Opened' AND event_params__menu_name = coalesce(terms['scroll_menu_name'], 'Scroll Menu')
    ) AS scroll_opened,
    count(*) FILTER (event_params__mini_game_ri = coalesce(terms['wheel_impression_ri'], 'Daily Spin')) AS wheel_impression,
    count(*) FILTER (event_params__mini_game_ri = coalesce(terms['wheel_skip_ri'], 'spin_skipped')) AS wheel_skips,
    wheel_impression - wheel_skips AS wheel_spins
FROM (
    SELECT
        *,
        CASE WHEN event_params__spent_to = 'Consumable Item' THEN shop_consumable_item END AS consumable,
        (SELECT map_from_entries(list((slot, term))) FROM vocabulary) AS terms
    FROM processed_events
)
WHERE session_duration_seconds > 15
GROUP BY user_pseudo_id, event_params__ga_session_id
