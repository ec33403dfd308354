WITH delivered AS (
    SELECT *, if(table_id = 'events_20260115', 2, 1) AS night FROM game_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered_at), 3 AS night
    FROM late_events AS late
    WHERE NOT EXISTS (
        FROM game_events AS known
        WHERE known.user_pseudo_id IS NOT DISTINCT FROM late.user_pseudo_id
            AND known.event_timestamp = late.event_timestamp
            AND known.event_name = late.event_name
            AND known.event_bundle_sequence_id IS NOT DISTINCT FROM late.event_bundle_sequence_id
            AND known.batch_event_index IS NOT DISTINCT FROM late.batch_event_index
    )
)
SELECT *, row_number() OVER (ORDER BY delivered::VARCHAR) AS file_row FROM delivered
