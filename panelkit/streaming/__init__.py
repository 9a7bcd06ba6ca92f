"""Structured Streaming jobs: land fetch runs as their pages arrive, and keep silver current."""
