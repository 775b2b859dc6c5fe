"""Data quality checks, profiling and repairs for sources (pre-load) and targets (post-load)."""
