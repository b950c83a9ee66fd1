"""Operators that turn a document corpus into training data for language models.

Spark handles partitioning and shuffles; each task processes batches of a few megabytes with NumPy and Arrow.
``queries`` applies each operator to the tables in a data folder.
"""
