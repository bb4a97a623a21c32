"""Predefined queries that run the jobs and reports on a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``; to choose the destination, call the job in ``routemark.plans`` directly.

Where a result can be expressed in plain SQL, a constant next to the function holds the equivalent DuckDB query.
It is an unoptimized, brute-force reference implementation that the tests compare the function against.
"""
