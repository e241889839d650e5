"""Structured Streaming versions of the catalog, checkout, import and relay jobs."""
