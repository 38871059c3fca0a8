"""Infer a draft mapping for new sources from their files.

Inference is based on counts that Spark aggregates over all lines. Only these counts, which are no larger than
the mapping they describe, are collected to the driver.
"""
