"""Multi-step jobs that write tables: the nightly run, exports and incremental maintenance."""
