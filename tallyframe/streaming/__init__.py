"""Structured Streaming jobs: counting streams, ordered stateful streams,
restart-safe result tables and stored tables merged batch by batch."""
