"""Structured Streaming ingestion of the JSON reading feed."""
