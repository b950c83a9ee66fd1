"""Structured Streaming queries that incrementally maintain stored tables.

Each function takes streaming DataFrames and an output directory, starts a query and returns it. Tables are
written to the output directory under the names given in the function's docstring. Without a trigger ``interval``
such as '1 minute', a query processes all available data and stops. Restarting it with the same directory
resumes from its checkpoint.

No query sets a watermark, because late rows must always be processed. Per-word and per-movie state is held in
Spark's state store. State as large as the input is held in bucketed tables instead, which each micro-batch
scans but never shuffles.
"""
