SELECT
    table_id AS source_table,
    count(*) AS event_count,
    count(DISTINCT user_pseudo_id) AS player_count,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM game_events
WHERE regexp_full_match(table_id, 'events_[0-9]{8}') AND table_id >= 'events_20251120'
GROUP BY table_id
