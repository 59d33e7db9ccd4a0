"""Structured Streaming jobs: exactly-once landing ingest and continuously maintained silver and reports."""
