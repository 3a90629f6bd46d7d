"""Structured Streaming jobs on the event topic. Each is checkpointed and writes batches idempotently."""
