-- uses: export_rows = ingested_rows, kpi_summary
SELECT * FROM kpi_summary
