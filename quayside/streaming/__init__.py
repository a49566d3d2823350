"""Structured Streaming counterparts of the batch jobs. Each takes a streaming DataFrame and starts a query."""
