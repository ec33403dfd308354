SELECT
    user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    table_id, geo.country AS country, make_timestamp(epoch_us(delivered_at)) AS delivered_at,
    CASE count(delivered_at) OVER event WHEN 0 THEN 'kept' WHEN count(*) OVER event THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM (SELECT * FROM game_events UNION ALL BY NAME SELECT * FROM late_events)
WINDOW event AS (PARTITION BY user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index)
QUALIFY row_number() OVER (event ORDER BY delivered_at DESC NULLS LAST, table_id, geo.country NULLS LAST) = 1
