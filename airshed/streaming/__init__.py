"""Structured Streaming: the topic source, sinks with saved progress, and the reading jobs."""
