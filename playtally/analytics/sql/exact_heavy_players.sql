SELECT user_pseudo_id, count(*) AS own_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM game_events
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
QUALIFY own_events * 100 > total_events
