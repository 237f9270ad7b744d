"""Structured Streaming jobs: streaming fusion, alerts, de-duplication, validation and log errors."""
