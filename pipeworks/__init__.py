"""Batch and streaming Spark jobs that produce exact results on dirty, skewed input."""

__version__ = "0.1.0"
