"""End-to-end jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that save tables also take ``out_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds the reference SQL queries used by the tests.
"""
