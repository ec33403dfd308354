SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    COLUMNS('^(.+)\.(.+)$') AS '\1__\2'
FROM (
    SELECT
        user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
        unnest(
            struct_pack(
                device, geo, app_info, traffic_source, privacy_info, user_ltv, event_dimensions, ecommerce,
                collected_traffic_source
            ),
            recursive := TRUE, keep_parent_names := TRUE
        )
    FROM game_events
)
