"""Streaming ingestion of swap files, file listings and the JSON-lines feed."""
