"""Structured Streaming jobs: topic log, exactly-once landing, continuous cleaning and aggregates, file replay."""
