-- uses: export_rows = rows_with_newest_shard, summary_rows
SELECT * FROM summary_rows
