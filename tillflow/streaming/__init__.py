"""Structured Streaming jobs: ingest, windowed revenue, alerts, live dashboard, resume."""
