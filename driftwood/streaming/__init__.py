"""Checkpointed Structured Streaming jobs built on the operators."""
