"""Data quality checks, source freshness, quarantine, profiling and late-arrival reports."""
