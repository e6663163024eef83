"""Structured Streaming: landing-folder sources, result sinks, streaming jobs and micro-batch jobs with state tables."""
