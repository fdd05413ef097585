"""Data quality checks, quarantine, reconciliation and table profiling."""
