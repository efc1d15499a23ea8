"""Structured Streaming jobs that incrementally update warehouse tables and alerts."""
