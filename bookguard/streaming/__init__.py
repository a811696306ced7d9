"""Structured Streaming versions of the stages, for sources that arrive over time."""
