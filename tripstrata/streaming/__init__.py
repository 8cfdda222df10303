"""Structured Streaming jobs for the layers and summaries that process available data and resume from checkpoints."""
