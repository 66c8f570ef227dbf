"""Structured Streaming jobs with durable, exactly-once results."""
