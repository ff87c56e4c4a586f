"""The chain's predefined jobs. Each takes a SparkSession and the source data directory.

Jobs that write tables also take an `output_dir`, which defaults to a new directory in the shared
scratch space. Where a job has a plain SQL equivalent, that SQL is stored alongside its code.
"""
