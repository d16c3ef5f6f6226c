"""Structured Streaming jobs that process new files in the landing zone and resume from their checkpoints."""
