"""Batch jobs. Each takes DataFrames and directory paths, and writes its results as tables."""
