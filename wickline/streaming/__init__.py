"""Structured Streaming jobs.

Jobs with small, mergeable per-key state use Spark's built-in streaming aggregations. When the logic needs all rows of
a connection or symbol in order, keyed state would force each key into a single task. Those jobs instead run the batch
operators on each micro-batch and persist their state in a versioned table.
"""
