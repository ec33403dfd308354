SELECT user_pseudo_id
FROM (
    SELECT * FROM game_events
    WHERE user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY event_timestamp DESC, event_bundle_sequence_id DESC NULLS LAST, batch_event_index DESC NULLS LAST,
            event_name DESC
    ) = 1
)
WHERE event_name IN ('app_remove', 'app_clear_data') AND DATE '2026-01-16' - make_timestamp(event_timestamp)::DATE > 30
