-- uses: enriched_events
SELECT
    event_no, event_datetime, event_name, user_pseudo_id, event_params__ga_session_id, app_info__version,
    device__mobile_marketing_name, device__operating_system_version,
    CASE WHEN in_session THEN lag(event_name) OVER session END AS prev_event_name,
    CASE WHEN in_session THEN lag(event_params__menu_name) OVER session END AS prev_event_menu,
    event_params__ad_network, event_params__ad_instance, event_params__ad_id, event_params__ad_error_code,
    event_server_delay_seconds
FROM enriched_events
WINDOW session AS (PARTITION BY user_pseudo_id, event_params__ga_session_id ORDER BY event_no)
QUALIFY event_name IN ('App Exception', 'Ad Load Failed')
