-- uses: flat_events, event_times
SELECT
    grouping(country, platform, daypart)::INT AS grouping_level,
    country, platform, daypart,
    count(*) AS event_count,
    count(DISTINCT user_pseudo_id) AS player_count,
    count(DISTINCT (user_pseudo_id, event_params__ga_session_id)) FILTER (in_session) AS session_count,
    count(*) FILTER (event_name = 'ad_rewarded') AS ads_watched,
    count(*) FILTER (event_name = 'question_completed') AS questions_completed,
    count(*) FILTER (event_name = 'app_exception') AS exceptions,
    ads_watched / nullif(player_count, 0) AS ads_per_player
FROM (SELECT flat_events.*, geo__country AS country, ts_daytime_named AS daypart FROM flat_events JOIN event_times USING (event_no))
GROUP BY CUBE (country, platform, daypart)
