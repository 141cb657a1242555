"""Structured Streaming jobs that keep reading tables current as rows land."""
