-- uses: enriched_events, session_gold
SELECT
    event_params__ga_session_id,
    user_pseudo_id,
    max(seconds) AS session_duration_seconds,
    max(seconds) >= 600 AS passed_10_min,
    min(event_datetime) AS session_start_time,
    CASE WHEN bool_or(starts) THEN count(DISTINCT who) FILTER (starts) END AS customer_character_count,
    CASE WHEN bool_or(starts) THEN coalesce(list(who ORDER BY event_no) FILTER (starts AND who IS NOT NULL), []) END
        AS character_list,
    coalesce(avg(event_params__current_tier) FILTER (starts), 0) AS average_tier,
    coalesce(avg(event_params__answered_wrong) FILTER (event_name = 'Question Completed'), 0) AS average_wrong_answers,
    count(*) FILTER (event_params__mini_game_ri = 'Daily Spin') AS wheel_impression,
    count(*) FILTER (event_params__mini_game_ri = 'spin_skipped') AS wheel_skips,
    wheel_impression - wheel_skips AS wheel_spins,
    count(*) FILTER (event_name = 'Ad Rewarded') AS ads_watched_count,
    max(gold_starting) AS gold_starting,
    max(gold_gained) AS gold_gained,
    max(gold_spent) AS gold_spent,
    max(gold_delta) AS gold_delta,
    max(is_depted_for_doll) AS is_depted_for_doll,
    count(*) FILTER (consumable = 'Potion') AS potions_bought,
    count(*) FILTER (consumable = 'Incense') AS incenses_bought,
    count(*) FILTER (consumable = 'Amulet') AS amulets_bought,
    count(*) FILTER (event_params__spent_to = 'AliCin') AS alicin_used,
    count(*) FILTER (event_params__spent_to = 'Cauldron') AS cauldron_used,
    count(*) FILTER (event_params__spent_to = 'Coffee') AS coffee_used,
    last(event_name ORDER BY is_action, event_no) AS last_event_name,
    last(event_datetime ORDER BY is_action, event_no) AS last_event_time,
    coalesce(customer_character_count, 0) // 3 AS bought_new_customer
FROM (
    SELECT
        *,
        round_even(session_duration_seconds * 100, 0) / 100 AS seconds,
        event_name = 'Question Started' AS starts,
        event_params__character_name AS who,
        CASE WHEN event_params__spent_to = 'Consumable Item' THEN shop_consumable_item END AS consumable,
        event_name NOT IN (
            'App Removed', 'App Data Cleared', 'App Updated', 'User Engagement', 'Screen Viewed', 'Firebase Campaign',
            'Starting Currencies', 'Earned Virtual Currency'
        ) AS is_action
    FROM enriched_events JOIN session_gold USING (user_pseudo_id, event_params__ga_session_id)
    WHERE session_duration_seconds > 15
)
GROUP BY event_params__ga_session_id, user_pseudo_id
