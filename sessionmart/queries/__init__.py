"""Predefined queries. Each takes a SparkSession and the raw table directory, and returns a DataFrame.

Queries that write tables use a new directory in the shared scratch space unless a location is given.
"""
