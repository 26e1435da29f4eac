"""Structured Streaming ingestion of the daily change extract."""
