"""Structured Streaming jobs that process late-arriving data and restart without data loss or duplicates."""
