SELECT
    user_pseudo_id,
    count(*) FILTER (event_name = 'Video Watched' AND event_params__tutorial_video = 'tutorial_video') AS tutorial_completed,
    (count(*) FILTER (event_params__wecolme_video = 'wecolme_video') > 0)::INT AS wecolme_video_played
FROM play_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
