-- uses: enriched_events
SELECT
    event_datetime, event_params__ga_session_id, event_name, event_params__ad_id, event_params__ad_unit_id,
    coalesce(event_params__ad_network, 'Unknown/Missing') AS event_params__ad_network,
    coalesce(event_params__ad_placement, 'Unknown/Missing') AS event_params__ad_placement,
    coalesce(event_params__ad_reward_type, 'Unknown/Missing') AS event_params__ad_reward_type,
    coalesce(event_params__ad_instance, 'Unknown/Missing') AS event_params__ad_instance,
    event_params__ad_error_code, event_params__character_name, event_params__current_tier,
    event_params__current_question_index, question_address, ts_weekday, ts_daytime_named, app_info__version,
    geo__country, device__operating_system, event_server_delay_seconds
FROM enriched_events
WHERE event_name IN ('Ad Loaded', 'Ad Closed', 'Ad Displayed', 'Ad Rewarded', 'Ad Load Failed', 'Ad Clicked')
