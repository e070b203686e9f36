"""Incremental table updates, using Structured Streaming or batch loads."""
