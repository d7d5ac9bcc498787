"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the raw tables it needs, runs the operators and returns the
result as a DataFrame. Jobs that publish tables write them into a fresh
lakehouse folder under ``spark.checkpoint.dir`` and return what was written.
"""
