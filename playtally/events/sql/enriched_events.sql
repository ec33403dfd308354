-- uses: flat_events, event_times, timed_events, event_progress, mini_game_results, purchases
SELECT * EXCLUDE (labels) REPLACE (
    coalesce(labels['event_name:' || event_name], event_name) AS event_name,
    coalesce(labels['ts_weekday:' || ts_weekday], ts_weekday) AS ts_weekday,
    coalesce(labels['character_name:' || event_params__character_name], event_params__character_name)
        AS event_params__character_name,
    coalesce(labels['menu_name:' || event_params__menu_name], event_params__menu_name) AS event_params__menu_name,
    coalesce(labels['mini_game_name:' || event_params__mini_game_name], event_params__mini_game_name)
        AS event_params__mini_game_name,
    coalesce(labels['mini_game_ri:' || event_params__mini_game_ri], event_params__mini_game_ri)
        AS event_params__mini_game_ri,
    coalesce(labels['currency_name:' || event_params__currency_name], event_params__currency_name)
        AS event_params__currency_name,
    coalesce(labels['where_its_earned:' || event_params__where_its_earned], event_params__where_its_earned)
        AS event_params__where_its_earned,
    coalesce(labels['how_its_earned:' || event_params__how_its_earned], event_params__how_its_earned)
        AS event_params__how_its_earned,
    coalesce(labels['where_its_spent:' || event_params__where_its_spent], event_params__where_its_spent)
        AS event_params__where_its_spent,
    coalesce(labels['ad_shown_where:' || event_params__ad_shown_where], event_params__ad_shown_where)
        AS event_params__ad_shown_where,
    coalesce(labels['spent_to:' || event_params__spent_to], event_params__spent_to) AS event_params__spent_to,
    coalesce(labels['doll_name:' || doll_name], doll_name) AS doll_name,
    coalesce(labels['shop_permanent_item:' || shop_permanent_item], shop_permanent_item) AS shop_permanent_item,
    coalesce(labels['shop_consumable_item:' || shop_consumable_item], shop_consumable_item) AS shop_consumable_item,
    coalesce(
        event_params__answered_wrong,
        CASE WHEN coalesce(labels['event_name:' || event_name], event_name) = 'Question Completed' THEN 0 END
    ) AS event_params__answered_wrong
)
FROM (
    SELECT
        f.* REPLACE (
            p.event_params__character_name AS event_params__character_name,
            p.event_params__current_tier AS event_params__current_tier,
            p.event_params__current_qi AS event_params__current_qi,
            b.event_params__spent_to AS event_params__spent_to
        ),
        f.event_name AS raw_event_name,
        t.event_time, t.time_delta, t.ts_weekday, t.ts_hour, t.ts_daytime_named, t.ts_is_weekend,
        t.event_server_delay_seconds,
        s.session_duration_seconds, s.session_duration_minutes, s.session_start_time, s.session_end_time,
        s.event_duration_seconds,
        p.event_params__current_question_index, p.cumulative_question_index, p.question_address,
        m.maze_gender, m.maze_hand, m.maze_level, m.buff_type, m.buff_gift, m.buff_gold, m.earned_buff_type,
        b.doll_name, b.shop_permanent_item, b.shop_consumable_item, b.board_item,
        (SELECT map_from_entries(list((field_name || ':' || raw_value, label))) FROM value_labels) AS labels
    FROM flat_events AS f
    JOIN event_times AS t USING (event_no)
    JOIN timed_events AS s USING (event_no)
    JOIN event_progress AS p USING (event_no)
    LEFT JOIN mini_game_results AS m USING (event_no)
    LEFT JOIN purchases AS b USING (event_no)
)
