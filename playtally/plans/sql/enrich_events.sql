-- uses: export_rows = rows_since_start, enriched_events
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index, event_params__ga_session_id,
    event_datetime, event_date, event_time, time_delta, ts_weekday, ts_hour, ts_daytime_named, ts_is_weekend,
    app_info__version, geo__country, device__operating_system,
    session_duration_seconds, session_duration_minutes, session_start_time, session_end_time, event_duration_seconds,
    event_params__character_name, event_params__current_tier, event_params__current_question_index,
    cumulative_question_index, question_address, event_params__answered_wrong, event_params__menu_name,
    event_params__mini_game_name, event_params__mini_game_ri,
    maze_gender, maze_hand, maze_level, buff_type, buff_gift, buff_gold, earned_buff_type,
    event_params__currency_name, event_params__gold, event_params__earned_amount, event_params__where_its_earned,
    event_params__how_its_earned, event_params__spent_amount, event_params__where_its_spent, event_params__spent_to,
    doll_name, shop_permanent_item, shop_consumable_item, board_item,
    event_params__ad_network, event_params__ad_shown_where, event_server_delay_seconds
FROM enriched_events
