"""Structured Streaming jobs over delivered revenue lines and lookup responses.

Sources are Parquet folders (or glob paths) to which new files of a table
arrive; each job keeps its progress in a checkpoint folder, so a stopped job
resumes without losing or repeating input, and results do not depend on
how the input is split into micro-batches.
"""
