"""Turn exports of mixed JSON documents about levees into relational and geospatial tables, on Spark."""

__version__ = "0.1.0"
