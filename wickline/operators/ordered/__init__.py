"""Order-dependent computations that stay parallel under key skew.

A window partitioned by symbol, connection or run sends all rows for a key to one task. These operators produce the
same results using windows over bounded blocks of each key, passing only small summaries between blocks.
"""
