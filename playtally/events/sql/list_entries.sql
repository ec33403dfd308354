-- uses: export_rows
SELECT file_row, event_timestamp, list_name, place, entry.key AS param_key, entry.value AS slots
FROM (
    SELECT file_row, event_timestamp, list_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (
        SELECT file_row, event_timestamp, 'event_params' AS list_name, event_params AS entries FROM export_rows
        UNION ALL SELECT file_row, event_timestamp, 'user_properties', user_properties FROM export_rows
        UNION ALL SELECT file_row, event_timestamp, 'item_params', item_params FROM export_rows
    )
)
WHERE entry.key IS NOT NULL
