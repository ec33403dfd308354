-- uses: mini_game_results
SELECT * EXCLUDE (event_no) FROM mini_game_results
