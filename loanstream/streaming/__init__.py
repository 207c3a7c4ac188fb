"""Structured Streaming jobs. Each stores its progress and tables in one output directory."""
