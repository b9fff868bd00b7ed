"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
