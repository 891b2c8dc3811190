"""Structured Streaming jobs over tick messages, stored ticks and statistics writes."""
