"""Data sources and sinks: source tables with declared schemas, stored tables and file directories."""
