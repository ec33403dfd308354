-- uses: enriched_events, session_lengths, user_profile, user_last_event
SELECT
    user_pseudo_id, first_event_date, total_sessions, total_characters_opened,
    round_even(coalesce(millis, 0) / 60000 * 100, 0) / 100 AS total_playtime_minutes,
    country, install_source, operating_system, operating_system_version, is_limited_ad_tracking, device_language, version,
    total_ads_watched, total_questions_answered, game_ended, tutorial_completed, second_session,
    last_event_date, last_event_name,
    wheel_impression, wheel_skips, wheel_impression - wheel_skips AS wheel_spins,
    (total_playtime_minutes >= 10)::INT AS passed_10_min
FROM user_profile
JOIN user_last_event USING (user_pseudo_id)
JOIN (
    SELECT
        user_pseudo_id,
        count(*) FILTER (event_name = 'Ad Rewarded') AS total_ads_watched,
        count(*) FILTER (event_name = 'Question Completed') AS total_questions_answered,
        count(*) FILTER (event_name = 'Game Ended') AS game_ended,
        count(*) FILTER (event_params__tutorial_video = 'tutorial_video') AS tutorial_completed,
        (count(*) FILTER (event_name = 'Session Started') > 1)::INT AS second_session,
        count(*) FILTER (event_params__mini_game_ri = 'Daily Spin') AS wheel_impression,
        count(*) FILTER (event_params__mini_game_ri = 'spin_skipped') AS wheel_skips
    FROM enriched_events GROUP BY user_pseudo_id
) USING (user_pseudo_id)
LEFT JOIN (SELECT user_pseudo_id, sum(millis) AS millis FROM session_lengths GROUP BY user_pseudo_id) USING (user_pseudo_id)
