"""Structured Streaming jobs: continuous loads and incrementally updated summary tables."""
