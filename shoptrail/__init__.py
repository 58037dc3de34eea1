"""Clickstream analytics for a web shop on Apache Spark.

The domain packages (``ingest``, ``analytics``, ``model``, ``streaming``) operate on DataFrames and
tables. ``plans`` binds them to a warehouse directory as named, runnable queries.
"""

__version__ = "0.1.0"
