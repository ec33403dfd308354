-- uses: export_rows = unique_rows, enriched_events
SELECT
    event_params__mini_game_name AS mini_game_name,
    maze_level,
    count(*) AS play_count,
    count(DISTINCT user_pseudo_id) AS player_count,
    count(*) FILTER (ending = 'Mini-game Completed') AS completed_count,
    count(*) FILTER (ending = 'Mini-game Failed') AS failed_count,
    count(*) FILTER (ending IS NULL OR ending = 'Mini-game Started') AS abandoned_count,
    completed_count / play_count AS win_rate,
    avg(seconds) FILTER (ending <> 'Mini-game Started') AS mean_seconds
FROM (
    SELECT *, lead(event_name) OVER game AS ending, lead(event_params__time_spent) OVER game AS seconds
    FROM enriched_events
    WHERE in_session
        AND event_params__mini_game_name IS NOT NULL
        AND event_name IN ('Mini-game Started', 'Mini-game Completed', 'Mini-game Failed')
    WINDOW game AS (PARTITION BY user_pseudo_id, event_params__ga_session_id, event_params__mini_game_name ORDER BY event_no)
)
WHERE event_name = 'Mini-game Started'
GROUP BY event_params__mini_game_name, maze_level
