"""Batch jobs.

Each job takes a SparkSession and the raw table directory, and returns a DataFrame. Jobs that write tables also take
``output_dir``; if it is omitted, they write to a new directory under the cluster's ``spark.checkpoint.dir``.
"""
