"""Structured Streaming: per-batch sinks, running profiles, outcome counts and the request job."""
