"""Structured Streaming: daily extracts loaded as they arrive, and the mart kept current."""
