"""Structured Streaming: topic sources and the restartable event jobs."""
