"""Summary tables, headline KPIs, and datasets for the report pages."""
