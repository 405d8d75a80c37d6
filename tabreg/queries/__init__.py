"""Predefined jobs for a telecom billing dataset.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that can be
expressed in plain SQL have an equivalent DuckDB query in an adjacent ``*_SQL`` constant, and the
tests compare the two results.
"""
