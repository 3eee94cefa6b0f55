"""Connected components of a large graph, by alternating star contractions.

Each round points every node at the smallest neighbour it knows, once for the larger
neighbours of a node and once for the smaller ones, so chains shorten by a constant
factor and the number of rounds grows with the logarithm of the longest one. A round is
two aggregations and two joins over the remaining links; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.skew import dealt_anew
from ledgerline.session import shared_root


def _lowest(links: DataFrame) -> DataFrame:
    return dealt_anew(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows (node, root) for every node with a link; root is its component's smallest node.

    Repeated links, links in both directions and self-links are fine; links with a null
    end are ignored. No links give no rows.
    """
    shared_root(links.sparkSession)  # checkpoints go to the shared folder
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = (
        links.where(F.col(a) != F.col(b)).select(high, low).distinct().checkpoint(eager=True)
    )
    seen = None
    while True:
        # the larger neighbours of a node move to the smallest neighbour of that node
        closer = links.join(_lowest(links), F.col("low") == F.col("node"), "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        closer = closer.distinct().checkpoint(eager=True)
        # the smaller neighbours of a node, and the node, move to the smallest of them
        joined = closer.join(_lowest(closer), F.col("high") == F.col("node"))
        ends = F.explode(F.array("high", "low")).alias("high")
        links = (
            joined.select(ends, F.col("lowest").alias("low"))
            .where(F.col("high") != F.col("low"))
            .distinct()
            .checkpoint(eager=True)
        )
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
