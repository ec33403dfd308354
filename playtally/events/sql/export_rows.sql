SELECT *, row_number() OVER () AS file_row FROM game_events
