-- uses: export_rows = rows_at_first, summary_rows
SELECT * FROM summary_rows
