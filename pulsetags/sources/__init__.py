"""Readers: declared table schemas, the raw feed parser and line sources."""
