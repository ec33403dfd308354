-- uses: export_rows = rows_after_erasure, derived_row_counts
SELECT * FROM derived_row_counts
