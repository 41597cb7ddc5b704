"""Structured Streaming jobs with checkpointed, replay-safe progress."""
