-- uses: departed_players
SELECT *, row_number() OVER () AS file_row
FROM (SELECT * FROM game_events UNION ALL BY NAME SELECT * EXCLUDE (delivered_at) FROM late_events)
ANTI JOIN departed_players USING (user_pseudo_id)
