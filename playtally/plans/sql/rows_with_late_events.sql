SELECT *, row_number() OVER () AS file_row FROM game_events
UNION ALL
SELECT * EXCLUDE (delivered_at), -row_number() OVER ()
FROM (
    SELECT * FROM late_events AS late
    ANTI JOIN game_events AS known
        ON late.event_timestamp = known.event_timestamp
        AND late.event_name = known.event_name
        AND late.user_pseudo_id IS NOT DISTINCT FROM known.user_pseudo_id
        AND late.event_bundle_sequence_id IS NOT DISTINCT FROM known.event_bundle_sequence_id
        AND late.batch_event_index IS NOT DISTINCT FROM known.batch_event_index
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index
        ORDER BY delivered_at, table_id
    ) = 1
)
