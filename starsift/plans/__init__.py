"""Named queries over a data directory, grouped by subject.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job
also write its outputs to a new directory under ``spark.checkpoint.dir``. Where a result can be reproduced
exactly in SQL, an adjacent ``.sql`` file of the same name contains the equivalent DuckDB query.
"""
