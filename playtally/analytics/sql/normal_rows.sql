-- uses: abnormal_players
SELECT *
FROM (SELECT *, row_number() OVER () AS file_row FROM game_events)
ANTI JOIN (SELECT user_pseudo_id FROM abnormal_players WHERE is_abnormal) USING (user_pseudo_id)
