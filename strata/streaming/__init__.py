"""Structured Streaming jobs: incremental, restartable staging of arriving files."""
