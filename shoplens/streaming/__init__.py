"""Structured Streaming jobs over arriving text files and message-topic records."""
