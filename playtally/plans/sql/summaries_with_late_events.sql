-- uses: export_rows = delivered_rows, summary_rows
SELECT * FROM summary_rows
