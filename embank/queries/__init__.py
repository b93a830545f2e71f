"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new scratch directory and return the data read back from it.
"""
