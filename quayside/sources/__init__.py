"""Readers that parse files, uploads and stored lines into records with string-typed fields."""
