"""Structured Streaming jobs. Each is checkpointed and can be stopped and restarted."""
