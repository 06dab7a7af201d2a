"""A lakehouse for ride-hail trip records, built on the Spark DataFrame API."""

__version__ = "0.1.0"
