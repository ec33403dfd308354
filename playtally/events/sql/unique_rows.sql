SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM game_events)
QUALIFY file_row = min(file_row) OVER (
    PARTITION BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index
)
