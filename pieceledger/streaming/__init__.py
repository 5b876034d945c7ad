"""Structured Streaming jobs that apply arriving snapshots to a table store."""
