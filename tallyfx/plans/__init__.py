"""Whole jobs over a folder of source tables.

``batch`` holds the batch jobs and ``streams`` the streaming jobs run to
completion; each takes ``(spark, source_dir)`` and returns a DataFrame.
``reference_sql`` restates the batch results as DuckDB SQL for the tests.
"""
