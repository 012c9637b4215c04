"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs operators or a job on the input tables in ``data_dir`` with default settings.
The input is never modified: a query that runs a job gives it a new output location under
``spark.checkpoint.dir`` and returns what the job wrote there. Most queries have an adjacent
``.sql`` file with an independent DuckDB reference implementation; see ``expected_sql``.
"""
