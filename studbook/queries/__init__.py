"""Jobs and reports, each exposed as a function that takes ``(spark, data)`` and returns a DataFrame.

``data`` is a directory with the Parquet tables ``breed_records``, ``raw_files``, ``api_responses``
and ``allowed_values``, or a mapping from those names to DataFrames. It is never modified. A query
that writes tables also takes a ``warehouse``, which defaults to a scratch warehouse that lasts for
the lifetime of the application.

``sql/`` holds a DuckDB reference definition for each query with an exact result.
"""
