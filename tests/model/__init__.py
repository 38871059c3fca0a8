"""Brute-force, row-by-row reference implementation of the import rules. It shares no code with the library."""
