"""Data models: staging, day-over-day, week-over-week and the weekly fact table."""
