-- uses: enriched_events
SELECT
    user_pseudo_id,
    min(event_date) AS first_event_date,
    count(DISTINCT event_params__ga_session_id) AS total_sessions,
    count(DISTINCT event_params__character_name) AS total_characters_opened,
    arg_min(geo__country, event_no) AS country,
    arg_min(app_info__install_source, event_no) AS install_source,
    arg_min(device__operating_system, event_no) AS operating_system,
    arg_min(device__operating_system_version, event_no) AS operating_system_version,
    arg_min(device__is_limited_ad_tracking, event_no) AS is_limited_ad_tracking,
    arg_min(device__language, event_no) AS device_language,
    arg_min(app_info__version, event_no) AS start_version,
    arg_max(app_info__version, event_no) AS version
FROM enriched_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
