-- uses: export_rows, param_values
SELECT
    field_name, raw_value, label,
    count(file_row) AS event_count,
    count(DISTINCT user_pseudo_id) AS player_count,
    CASE WHEN event_count = 0 THEN 'unused' WHEN label IS NULL THEN 'unmapped' ELSE 'mapped' END AS status
FROM (
    SELECT file_row, user_pseudo_id, 'event_name' AS field_name, event_name AS raw_value FROM export_rows
    UNION ALL
    SELECT file_row, user_pseudo_id, param_key, as_text
    FROM export_rows JOIN param_values USING (file_row)
    WHERE list_name = 'event_params' AND param_key <> 'event_name' AND as_text IS NOT NULL
)
FULL JOIN value_labels USING (field_name, raw_value)
WHERE field_name IN (
    'event_name', 'character_name', 'menu_name', 'mini_game_ri', 'mini_game_name', 'currency_name',
    'where_its_earned', 'how_its_earned', 'where_its_spent', 'ad_shown_where'
)
GROUP BY field_name, raw_value, label
