SELECT
    table_id AS source_table,
    bool_or(is_late) AS reloaded,
    count(*) FILTER (NOT is_late) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT user_pseudo_id) AS players_after,
    max(event_timestamp) AS last_timestamp
FROM (
    SELECT table_id, user_pseudo_id, event_timestamp, FALSE AS is_late FROM game_events
    UNION ALL SELECT table_id, user_pseudo_id, event_timestamp, TRUE FROM late_events
)
GROUP BY table_id
