"""Ingest landing files into the raw table and transform raw payloads into long and wide rate tables."""
