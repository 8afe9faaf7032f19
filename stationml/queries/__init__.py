"""Job entry points, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a dataset folder, described in `stationml.queries.dataset`. Jobs that write files
get a new folder under ``spark.checkpoint.dir`` for each call. The modules ending in ``_sql``
contain equivalent DuckDB SQL queries, which the tests use as reference implementations.
"""
