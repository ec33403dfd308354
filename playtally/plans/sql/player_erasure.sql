-- uses: departed_players, earlier = derived_row_counts, later = row_counts_after_erasure
WITH judged AS (
    SELECT table_id, is_late, (user_pseudo_id IN (FROM departed_players)) IS TRUE AS is_erased
    FROM (
        SELECT table_id, user_pseudo_id, FALSE AS is_late FROM game_events
        UNION ALL SELECT table_id, user_pseudo_id, TRUE FROM late_events
    )
)
SELECT
    'store' AS table_name,
    table_id AS source_table,
    count(*) FILTER (NOT is_late) AS rows_before,
    count(*) FILTER (NOT is_erased) AS rows_after,
    count(*) FILTER (is_erased AND NOT is_late) AS rows_erased,
    count(*) FILTER (is_erased AND is_late) AS rows_refused
FROM judged
GROUP BY table_id
UNION ALL
SELECT table_name, NULL, earlier.row_count, later.row_count, NULL, NULL FROM earlier JOIN later USING (table_name)
