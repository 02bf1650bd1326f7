"""Data sources and sinks: raw tables, API payloads and published tables."""
