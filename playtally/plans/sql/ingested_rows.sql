-- uses: rows_since_start, daily_shards
SELECT * FROM rows_since_start SEMI JOIN daily_shards USING (table_id)
