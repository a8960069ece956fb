"""Game and movie recommendation jobs for Apache Spark.

Jobs are defined in ``plans`` and ``streaming``. They read data through ``sources`` and are built
from ``operators`` (DataFrame transformations) and ``functions`` (column expressions).
"""
