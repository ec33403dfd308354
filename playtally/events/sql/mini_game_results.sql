-- uses: flat_events
SELECT
    event_no, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__mini_game_ri,
    CASE WHEN is_maze THEN nullif(regexp_extract(tokens[3], '(Woman|Man)Hand([\pL\pN]+)', 1), '') END AS maze_gender,
    CASE WHEN is_maze THEN nullif(regexp_extract(tokens[3], '(Woman|Man)Hand([\pL\pN]+)', 2), '') END AS maze_hand,
    CASE WHEN is_maze THEN tokens[6] END AS maze_level,
    CASE WHEN is_buff THEN nullif(regexp_extract(tokens[2], '[\pL\pN]+'), '') END AS buff_type,
    CASE WHEN is_buff THEN coalesce(lower(tokens[4]) = 'true', FALSE) END AS buff_gift,
    CASE WHEN is_buff THEN coalesce(lower(tokens[6]) = 'true', FALSE) END AS buff_gold,
    CASE WHEN is_earned THEN nullif(regexp_extract(tokens[3], '[\pL\pN]+'), '') END AS earned_buff_type
FROM (
    SELECT
        *,
        string_split(event_params__mini_game_ri, '_') AS tokens,
        starts_with(event_params__mini_game_ri, 'maze_hand') AS is_maze,
        starts_with(event_params__mini_game_ri, 'buff') AS is_buff,
        starts_with(event_params__mini_game_ri, 'earned_buff') AS is_earned
    FROM flat_events
    WHERE event_params__mini_game_ri IS NOT NULL
)
