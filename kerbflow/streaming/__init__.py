"""Structured Streaming jobs. Each runs on a trigger, or processes the available input and stops."""
