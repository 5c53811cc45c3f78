"""Structured Streaming: landed-file source, parsing, scoring and idempotent sinks."""
