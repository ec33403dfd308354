-- uses: incremental_shard_ingest
SELECT source_table, event_count FROM incremental_shard_ingest
