WITH delivered AS (
    SELECT table_id, user_pseudo_id, TIMESTAMP '-infinity' AS delivered_at FROM game_events
    UNION ALL SELECT table_id, user_pseudo_id, delivered_at::TIMESTAMP FROM late_events
), versions AS (
    SELECT
        *,
        (row_number() OVER in_order)::INTEGER AS version_no,
        lead(delivered_at) OVER in_order AS superseded_at,
        CASE
            WHEN superseded_at IS NULL THEN 'current'
            WHEN superseded_at < TIMESTAMP '2026-01-19 06:00' - INTERVAL 48 HOUR THEN 'expired'
            ELSE 'kept'
        END AS status
    FROM (SELECT DISTINCT table_id, delivered_at FROM delivered)
    WINDOW in_order AS (PARTITION BY table_id ORDER BY delivered_at)
)
SELECT
    table_id AS source_table,
    version_no,
    superseded_at,
    count(*) AS rows_stored,
    status,
    if(status = 'expired', NULL, count(*)) AS rows_readable,
    if(status = 'expired', NULL, count(DISTINCT user_pseudo_id)) AS players_readable
FROM versions JOIN delivered USING (table_id)
WHERE delivered.delivered_at <= versions.delivered_at
GROUP BY table_id, version_no, superseded_at, status
