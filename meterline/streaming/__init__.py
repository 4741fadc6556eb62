"""Structured Streaming jobs: readings and messages in, closed days and points out."""
