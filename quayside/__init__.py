"""Quayside: mapping-driven ingestion of external text files into typed, validated Spark tables."""

__version__ = "0.1.0"
