SELECT
    user_pseudo_id,
    count(*) FILTER (event_name = 'Ad Rewarded') AS ad_rewarded,
    count(*) FILTER (event_name = 'Question Completed') AS question_completed,
    count(*) FILTER (event_name = 'Game Ended') AS game_ended,
    count(*) FILTER (event_name = 'App Removed') AS app_removed,
    count(*) FILTER (event_name = 'Session Started') AS session_started
FROM play_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
