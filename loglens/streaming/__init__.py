"""Structured Streaming jobs with exactly-once results; see ``loglens.streaming.jobs``."""
