"""Built-in queries on a data folder, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that also publish tables or documents accept an ``output`` folder, which defaults to a new
folder under ``spark.checkpoint.dir``. The ``sql`` folder specifies the expected results in DuckDB SQL.
"""
