"""Structured Streaming jobs: landed lines and fixture requests processed as they arrive."""
