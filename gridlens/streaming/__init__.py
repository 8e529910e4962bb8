"""Structured Streaming and incremental jobs that keep the readings and results current."""
