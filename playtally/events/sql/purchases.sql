-- uses: flat_events
SELECT
    event_no, user_pseudo_id, event_timestamp, event_name, event_bundle_sequence_id, batch_event_index,
    event_params__where_its_spent,
    coalesce(category, target) AS event_params__spent_to,
    CASE WHEN category = 'Doll' THEN regexp_replace(split_part(target, 'doll', 1), '^\s+|\s+$', '', 'g') END AS doll_name,
    CASE WHEN category = 'Permanent Item' THEN permanent END AS shop_permanent_item,
    CASE WHEN category = 'Consumable Item' THEN consumable END AS shop_consumable_item,
    CASE WHEN category = 'Board Item' THEN target END AS board_item
FROM (
    SELECT
        *,
        event_params__spent_to AS target,
        regexp_extract(target, 'dreamcatcher|catcollar|library1|library2|bugspray|schedule|crystal|horseshoe') AS permanent,
        regexp_extract(target, 'potion|ıncense|amulet|incense') AS consumable,
        CASE
            WHEN contains(target, 'doll') THEN 'Doll'
            WHEN permanent <> '' THEN 'Permanent Item'
            WHEN consumable <> '' THEN 'Consumable Item'
            WHEN event_params__where_its_spent IN ('board', 'board_item')
                AND coalesce(target, '') NOT IN ('Doll', 'Crystal Ball', 'Permanent Item', 'Consumable Item')
                THEN 'Board Item'
            WHEN target = 'key' THEN 'Key'
        END AS category
    FROM flat_events
    WHERE event_params__spent_to IS NOT NULL OR event_params__where_its_spent IS NOT NULL
)
