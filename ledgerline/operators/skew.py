"""Help for joins on keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_anew(table: DataFrame) -> DataFrame:
    """``table`` without its partitioning by key, in partitions of a size that Spark chooses.

    A join whose input is already partitioned by an aggregation can't be split by
    adaptive execution; after this, a hot key on the other side can.
    """
    return table.hint("rebalance")
