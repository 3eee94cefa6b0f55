"""Structured Streaming versions of the load and aggregation jobs.

Each stream reads files as they arrive, and its final table equals the batch job over all
input, whatever the arrival order; a micro-batch repeated after a restart changes nothing.

The loads keep what they know of each key in Spark's state store (``keyed``), so a
micro-batch costs what its own keys cost. The revenue stream joins two tables and
recomputes the days a micro-batch touches from the rows received for them.
"""
