-- uses: enriched_events
SELECT view_name, event_date, count(*) AS row_count, count(DISTINCT user_pseudo_id) AS player_count
FROM (
    SELECT event_date, user_pseudo_id, unnest([
        CASE WHEN event_params__ga_session_id IS NOT NULL THEN 'sessions' END,
        CASE WHEN user_pseudo_id IS NOT NULL THEN 'players' END,
        CASE WHEN event_params__character_name IS NOT NULL THEN 'character' END,
        CASE WHEN event_params__current_question_index IS NOT NULL THEN 'questions' END,
        CASE WHEN event_params__mini_game_name IS NOT NULL THEN 'mini_games' END,
        CASE WHEN event_params__currency_name = 'Energy' THEN 'crystal_and_energy' END,
        CASE WHEN event_params__currency_name = 'Gold' THEN 'shop_and_gold' END,
        CASE WHEN event_params__ad_unit_id IS NOT NULL THEN 'ads' END,
        'technical'
    ]) AS view_name
    FROM enriched_events
)
WHERE view_name IS NOT NULL
GROUP BY view_name, event_date
