-- uses: enriched_events
SELECT
    event_date,
    ts_weekday AS weekday,
    count(DISTINCT user_pseudo_id) AS unique_users,
    count(*) FILTER (event_name = 'First Open') AS new_users,
    count(*) FILTER (device__operating_system = 'ANDROID') AS android_users,
    count(*) FILTER (device__operating_system = 'IOS') AS ios_users,
    count(*) FILTER (event_name = 'App Removed') AS uninstall_count,
    count(DISTINCT event_params__ga_session_id) AS unique_sessions,
    count(*) FILTER (event_name = 'Ad Rewarded') AS ads_watched,
    count(*) FILTER (event_name = 'Question Started') AS questions_started,
    count(*) FILTER (event_name = 'Question Completed') AS questions_completed
FROM enriched_events
GROUP BY ALL
