"""Structured Streaming jobs with checkpointed, exactly-once outputs."""
