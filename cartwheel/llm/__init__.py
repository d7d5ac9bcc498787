"""Preparing text, vectors and conversations as training data for language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and a
job ``(spark, data_dir) -> DataFrame`` that applies it to its whole table.
"""
