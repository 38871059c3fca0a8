"""Mapping configuration: loading, validation, load ordering, renaming and draft generation."""
