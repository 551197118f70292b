"""Structured Streaming twins of the batch jobs over the live keyed JSON feed."""
