SELECT *, row_number() OVER () AS file_row
FROM game_events
WHERE event_timestamp >= epoch_us(TIMESTAMP '2025-11-20')
