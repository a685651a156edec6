"""Structured Streaming jobs: the relay and the other consumers of the topic."""
