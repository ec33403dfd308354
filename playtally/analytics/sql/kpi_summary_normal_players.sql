-- uses: export_rows = normal_rows, kpi_summary
SELECT * FROM kpi_summary
