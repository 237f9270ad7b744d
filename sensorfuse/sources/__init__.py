"""Readers: feed tables with explicit schemas, raw JSON-lines folders, logs and registries."""
