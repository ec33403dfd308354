-- uses: summary_tables_build, enriched_events
SELECT table_name, row_count FROM summary_tables_build UNION ALL SELECT 'enriched_events', count(*) FROM enriched_events
