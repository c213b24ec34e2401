"""End-to-end jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``*_SQL`` constant next to a job is its reference query in DuckDB SQL,
with the input tables as views and UTC as the time zone. The tests compare each job's result with its query.
"""
