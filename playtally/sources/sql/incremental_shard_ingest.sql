-- uses: daily_shards
SELECT
    table_id AS source_table,
    count(event_timestamp) AS event_count,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM daily_shards LEFT JOIN game_events USING (table_id)
WHERE table_id NOT IN (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') FROM ingest_ledger)
GROUP BY table_id
