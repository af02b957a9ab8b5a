"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to the function holds the DuckDB
equivalent, and the test suite checks that both return the same rows.
"""
