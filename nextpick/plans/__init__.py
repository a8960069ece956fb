"""Batch jobs.

Every job takes a SparkSession and a source (a directory of tables, or ``Locations``) and returns a
DataFrame. Jobs with an ``output`` argument also publish their tables there as a new release,
which supersedes the previous one for readers. The ``*_sql`` modules contain equivalent DuckDB
reference queries, which the tests use to verify the jobs.
"""
