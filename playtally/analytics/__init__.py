"""Analyses beyond the daily report: audience, gameplay, journeys, economy, stability and data quality."""
