"""Structured Streaming: continuous trend and sentiment jobs and their sinks."""
