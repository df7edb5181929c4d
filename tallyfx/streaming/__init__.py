"""Structured Streaming jobs: ledger landing, newest trade versions, alerting and ingest lag."""
