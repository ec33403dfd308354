-- uses: mini_game_results
SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__mini_game_ri, maze_gender, maze_hand, maze_level
FROM mini_game_results
WHERE starts_with(event_params__mini_game_ri, 'maze_hand')
