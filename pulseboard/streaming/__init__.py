"""Structured Streaming jobs: continuous check-in ingest, weekly metrics and team KPIs."""
