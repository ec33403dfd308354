"""Readers and writers for the shard store, JSON, CSV, archives and merge tables."""
