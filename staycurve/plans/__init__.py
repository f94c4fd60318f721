"""Batch jobs. Each takes a SparkSession and the source data location, and returns a DataFrame.

Additional outputs are written to ``output_dir``, which is new for every run. Data that persists
across runs, such as snapshots, is stored in ``store_dir``. Each defaults to a new directory under
the session's shared directory.
"""
