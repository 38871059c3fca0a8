"""Continuous import pipelines built on Structured Streaming."""
