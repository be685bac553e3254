"""Readers and writers for swap records, the JSON-lines feed and stored tables."""
