"""Runnable reports and jobs: each takes a SparkSession and an input location and returns a DataFrame.

Jobs that write also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB reference queries for testing the exact reports.
"""
