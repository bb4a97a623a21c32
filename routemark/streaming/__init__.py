"""Structured Streaming jobs for incoming events and dump files."""
