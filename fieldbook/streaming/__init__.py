"""Keyed tables kept current from deliveries, in batch or with Structured Streaming."""
