"""Structured Streaming jobs: consume and publish the order topic, load documents."""
