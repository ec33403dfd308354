-- uses: delivered_rows
SELECT * FROM delivered_rows WHERE regexp_full_match(table_id, 'events_[0-9]{8}') AND table_id >= 'events_20251120'
