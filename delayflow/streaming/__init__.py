"""Structured Streaming queries, each taking its sources and sinks as arguments."""
