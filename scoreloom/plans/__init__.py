"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. They read the written data back and return it.
"""
