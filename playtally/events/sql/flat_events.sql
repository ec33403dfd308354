-- uses: export_rows, param_values
SELECT
    nested.* EXCLUDE (event_params, user_properties, item_params, items),
    make_timestamp(event_timestamp) AS event_datetime,
    event_datetime::DATE AS event_date,
    row_number() OVER (
        ORDER BY event_timestamp, event_bundle_sequence_id NULLS FIRST, batch_event_index NULLS FIRST, event_name, file_row
    ) AS event_no,
    geo.country AS geo__country,
    app_info.version AS app_info__version,
    app_info.install_source AS app_info__install_source,
    device.operating_system AS device__operating_system,
    device.operating_system_version AS device__operating_system_version,
    device.is_limited_ad_tracking AS device__is_limited_ad_tracking,
    device.language AS device__language,
    device.mobile_marketing_name AS device__mobile_marketing_name,
    first_open_millis,
    integers['ga_session_id'] AS event_params__ga_session_id,
    integers['current_tier'] AS event_params__current_tier,
    integers['current_qi'] AS event_params__current_qi,
    integers['answered_wrong'] AS event_params__answered_wrong,
    integers['engagement_time_msec'] AS event_params__engagement_time_msec,
    reals['gold'] AS event_params__gold,
    reals['earned_amount'] AS event_params__earned_amount,
    reals['spent_amount'] AS event_params__spent_amount,
    reals['time_spent'] AS event_params__time_spent,
    texts['character_name'] AS event_params__character_name,
    texts['menu_name'] AS event_params__menu_name,
    texts['mini_game_name'] AS event_params__mini_game_name,
    texts['mini_game_ri'] AS event_params__mini_game_ri,
    texts['currency_name'] AS event_params__currency_name,
    texts['where_its_earned'] AS event_params__where_its_earned,
    texts['how_its_earned'] AS event_params__how_its_earned,
    texts['where_its_spent'] AS event_params__where_its_spent,
    texts['spent_to'] AS event_params__spent_to,
    texts['ad_id'] AS event_params__ad_id,
    texts['ad_unit_id'] AS event_params__ad_unit_id,
    texts['ad_network'] AS event_params__ad_network,
    texts['ad_instance'] AS event_params__ad_instance,
    texts['ad_placement'] AS event_params__ad_placement,
    texts['ad_reward_type'] AS event_params__ad_reward_type,
    texts['ad_shown_where'] AS event_params__ad_shown_where,
    texts['ad_error_code'] AS event_params__ad_error_code,
    texts['tutorial_video'] AS event_params__tutorial_video,
    texts['fatal'] AS event_params__fatal,
    user_pseudo_id IS NOT NULL AND event_params__ga_session_id IS NOT NULL AS in_session
FROM (SELECT * EXCLUDE (event_date) FROM export_rows) AS nested
LEFT JOIN (
    SELECT
        file_row,
        map_from_entries(list((param_key, as_text))) AS texts,
        map_from_entries(list((param_key, as_real))) AS reals,
        map_from_entries(list((param_key, as_integer))) AS integers
    FROM param_values WHERE list_name = 'event_params' GROUP BY file_row
) USING (file_row)
LEFT JOIN (
    SELECT file_row, as_integer AS first_open_millis
    FROM param_values WHERE list_name = 'user_properties' AND param_key = 'first_open_time'
) USING (file_row)
