"""Batch jobs, models and reports, organized into one package per domain."""
