"""Playtally: analytics for mobile-game telemetry on Apache Spark."""

__version__ = "0.1.0"
