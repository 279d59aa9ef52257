"""Structured Streaming ingestion jobs. Each job processes the available data, checkpoints and stops."""
