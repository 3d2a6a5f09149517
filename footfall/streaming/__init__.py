"""Structured Streaming jobs: presence, audience, visit history and publishers."""
