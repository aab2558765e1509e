"""Incremental jobs on Structured Streaming: file streams with checkpoints."""
