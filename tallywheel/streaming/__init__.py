"""Incremental jobs on Structured Streaming.

Each call processes the files that have arrived since the previous call with the same ``output_dir``, then returns
the stored result. ``files_per_batch`` limits the size of each micro-batch, and so the work done between commits.
"""
