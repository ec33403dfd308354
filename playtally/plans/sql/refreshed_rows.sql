SELECT *, row_number() OVER () AS file_row
FROM (SELECT * FROM game_events UNION ALL BY NAME SELECT * EXCLUDE (delivered_at) FROM late_events)
WHERE regexp_full_match(table_id, 'events_[0-9]{8}') AND table_id >= 'events_20251120'
    AND make_timestamp(event_timestamp) >= TIMESTAMP '2025-11-20'
