-- uses: flat_events
SELECT
    user_pseudo_id,
    min(event_datetime) AS first_seen,
    max(event_datetime) AS last_seen,
    count(*) AS total_events,
    count(DISTINCT event_params__ga_session_id) AS total_sessions,
    count(DISTINCT event_date) AS active_days,
    count(*) FILTER (event_name = 'ad_rewarded') AS total_ads_watched,
    count(*) FILTER (event_name = 'question_completed') AS total_questions_answered,
    arg_min(geo__country, event_no) AS country,
    arg_max(app_info__version, event_no) AS version
FROM flat_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
