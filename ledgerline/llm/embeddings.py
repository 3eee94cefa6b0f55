"""Near-duplicate embeddings by random-hyperplane hashing with exact verification.

The signs of a vector's products with random hyperplanes form its bucket in a table; the
smaller the angle between two vectors, the likelier they share a bucket. The number of
hyperplanes grows with the logarithm of the table so that buckets keep their mean size, and
the number of tables follows from the wanted recall at the similarity threshold, where it
is lowest.

Inside a bucket all cosines are computed in double precision as matrix products. A pair
that meets in several tables counts in the first only. Each bucket reports per vector how
many others it links to and one link that keeps its group connected, never the pairs.
Buckets of many vectors are cut into blocks, and each two blocks are one group of work, so
no task has to hold a bucket. Equal vectors are compared once and counted by their number.

Defined cases: vectors that are null, zero or hold null or non-finite components link with
nothing and are their own component; vectors of different lengths are not compared; a
repeated row is a vector of its own, linked with its copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.operators.skew import dealt_anew
from ledgerline.session import shared_root

BUCKET = 512  # mean number of vectors in a bucket
BLOCK = 1024  # vectors of a bucket that are compared with each other at once


def plan_tables(n_vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables."""
    planes = max(1, math.ceil(math.log2(max(1, n_vectors) / BUCKET)))
    meet = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - meet)))


def bucket_codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of each vector (row) in each table (column)."""
    normals = np.random.default_rng(11).standard_normal((planes * tables, vectors.shape[1]))
    signs = (vectors @ normals.T > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes, dtype=np.int64))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node it reaches over the links a-b."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _linked(vectors: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """Rows (node, links, other): links found per bucket, and one node each is connected to."""
    planes, tables = plan_tables(vectors.count(), min_cosine, recall)

    @F.pandas_udf("array<bigint>")
    def codes(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        for _, same_length in embedding.groupby(embedding.map(len)):
            found = bucket_codes(np.stack(same_length).astype(float), planes, tables)
            for at, row in zip(same_length.index, found):
                out[at] = row
        return out

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, left, right = key[0], key[3], key[4]
        units = np.stack(rows["embedding"]).astype(float)
        units /= np.abs(units).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
        own = np.flatnonzero(block == left)
        links, ends = np.zeros(len(rows), np.int64), []
        earlier = bucket_codes(units, planes, table) if table else None
        for at in range(0, len(own), BLOCK):
            some = own[at : at + BLOCK]
            others = np.flatnonzero(block == right)
            a, b = np.nonzero(units[some] @ units[others].T >= min_cosine)
            a, b = some[a], others[b]
            keep = a < b if left == right else np.ones(len(a), bool)
            a, b = a[keep], b[keep]
            for column in range(table):
                new = earlier[a, column] != earlier[b, column]
                a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = _roots(len(rows), a, b)
            ends.append((np.flatnonzero(roots != np.arange(len(rows))), roots))
        nodes = rows["node"].to_numpy()
        found = np.flatnonzero(links)
        counted = pd.DataFrame({"node": nodes[found], "links": links[found], "other": nodes[found]})
        joined = [
            pd.DataFrame({"node": nodes[at], "links": 0, "other": nodes[roots[at]]})
            for at, roots in ends
        ]
        return pd.concat([counted, *joined])

    entries = vectors.select(
        "node", "embedding", "copies", F.size("embedding").alias("length"),
        F.posexplode(codes("embedding")).alias("table", "code"),
    )
    place = ["table", "code", "length"]
    crowded = (
        entries.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    )
    blocks = F.coalesce("blocks", F.lit(1))
    work = (
        entries.join(dealt_anew(crowded), place, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("left", F.least("block", "with"))
        .withColumn("right", F.greatest("block", "with"))
    )
    return work.groupBy(*place, "left", "right").applyInPandas(
        compare, "node bigint, links bigint, other bigint"
    )


def near_duplicate_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    min_cosine: float = 0.9,
    recall: float = 0.999,
) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per vector."""
    shared_root(rows.sparkSession)  # checkpoints go to the shared folder
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    broken = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    usable = F.coalesce(~broken & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = (
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    linked = _linked(vectors, min_cosine, recall).checkpoint(eager=True)
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(linked, "node", "other").withColumnRenamed("node", "member")
    grouped = (
        vectors.join(links, "node", "left")
        .join(roots, F.col("node") == F.col("member"), "left")
        .select(
            "embedding",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
        .checkpoint(eager=True)
    )
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(dealt_anew(names), "root").select("embedding", "n_links", "component_id")
    together = rows.where(usable).join(dealt_anew(named), "embedding").drop("embedding")
    alone = rows.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return together.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates and its group's smallest id."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
