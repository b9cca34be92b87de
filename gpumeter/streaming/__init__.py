"""Structured Streaming versions of the ingest, the quarantine and the running rollups."""
