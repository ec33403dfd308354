-- uses: export_rows = rows_after_withdrawal, summary_rows
SELECT * FROM summary_rows
