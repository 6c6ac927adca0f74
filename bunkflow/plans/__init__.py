"""Batch jobs, organized by domain.

Each job takes `(spark, source, ...)` and returns a DataFrame. `source` is anything `open_tables` accepts. Jobs that
persist data take a `target` directory, defaulting to temporary storage that lasts until the application exits. Where a
job can be expressed in SQL, the sibling `sql` module provides a DuckDB reference query, and the tests compare the two.
"""
