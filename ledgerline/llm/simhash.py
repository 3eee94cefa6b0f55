"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; each is the majority vote of the same bit over the hashes of a
document's word shingles, so similar texts differ in few bits. To find all fingerprints
within ``radius`` bits without comparing all pairs, every fingerprint is stored in
``2 ** (radius + 1) - 1`` tables under a masked copy. Bit i carries a code of
``radius + 1`` bits, and table v masks the bits whose code has an odd overlap with v. At
most ``radius`` codes never span the whole code space, so some v has an even overlap with
the codes of all differing bits: in that table the pair agrees. No pair within the radius
is missed, whatever the data.

Equal texts share one fingerprint and count once. In a table, small groups are compared
pair by pair. A crowded group is linked without pairs: each fingerprint is sent to all
bit patterns within two flips of the unmasked bits, and two fingerprints within three bits
meet at a pattern that is one flip from one of them. By geometry only a bounded number of
fingerprints can meet at a pattern.

Defined cases: null, empty and blank texts have the fingerprint zero and link like others;
texts with fewer words than a shingle are one shingle; rows with a null id take part and
get the smallest id of their group, or null when it has none; repeated rows are reported
as often as they occur, and one of them stays when a group is reduced to one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import connected_components
from ledgerline.operators.skew import dealt_anew
from ledgerline.session import shared_root

BITS = 64
RADIUS = 3
CROWDED = 256  # group size from which links are found without comparing pairs
BLOCK = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a whole text."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z, ASCII space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(42))
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(BLOCK, n - at))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str = "text", shingle_words: int = 3) -> F.Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks() -> list[int]:
    """One mask per table; any ``RADIUS`` bits are all unmasked in at least one table."""
    vectors = range(1, 1 << (RADIUS + 1))
    codes = [1 + bit % len(vectors) for bit in range(BITS)]
    return [
        sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in vectors
    ]


def _xor(column: str, mask: int) -> F.Column:
    return F.col(column).bitwiseXOR(F.lit(_signed(mask)))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fp`` values within ``RADIUS`` bits."""
    masks = covering_masks()
    entries = fingerprints.select(
        "fp",
        F.posexplode(
            F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks])
        ).alias("table", "key"),
    )
    sizes = entries.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    grouped = entries.join(dealt_anew(sizes), ["table", "key"]).checkpoint(eager=True)

    small = grouped.where(F.col("size") <= CROWDED).select("table", "key", "fp")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS
    pairs = (
        small.withColumnRenamed("fp", "a")
        .join(small.withColumnRenamed("fp", "b"), ["table", "key"])
        .where((F.col("a") < F.col("b")) & near)
        .select("a", "b")
    )

    crowded = grouped.where(F.col("size") > CROWDED)
    if crowded.isEmpty():
        return pairs
    free = [[1 << bit for bit in range(BITS) if not m >> bit & 1] for m in masks]
    once = [[0, *bits] for bits in free]
    twice = [[x | y for x, y in combinations(bits, 2)] for bits in free]

    def stations(flips: list[list[int]], close: bool) -> DataFrame:
        by_table = F.array(*[F.array(*[F.lit(_signed(x)) for x in row]) for row in flips])
        return crowded.select(
            "table", "fp", F.explode(F.element_at(by_table, F.col("table") + 1)).alias("flip")
        ).select(
            "fp",
            F.col("fp").bitwiseXOR(F.col("flip")).alias("station"),
            F.lit(close).alias("close"),
        )

    met = (
        stations(once, True)
        .union(stations(twice, False))
        .groupBy("station")
        .agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("all"))
        .where(F.col("a").isNotNull() & (F.size("all") > 1))
    )
    return pairs.union(met.select("a", F.explode("all").alias("b")).where("a <> b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """Rows (doc_id, fp, root, component_id), one per document.

    ``root`` is the group's smallest fingerprint, ``component_id`` its smallest document id.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    prints = docs.select(
        F.col(doc_id).alias("doc_id"), fingerprint_column(text, shingle_words).alias("fp")
    ).checkpoint(eager=True)
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint(eager=True)
    roots = connected_components(fingerprint_links(distinct), "a", "b")
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    ).checkpoint(eager=True)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(dealt_anew(groups), "root").select("fp", "root", "component_id")
    return prints.join(dealt_anew(named), "fp").select("doc_id", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fp"))
    chosen = (
        near_duplicate_groups(docs, shingle_words)
        .groupBy("root")
        .agg(first.alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.fp").alias("kept_fp"))
    )
    # the documents' own columns travel in a struct, so their names can't clash
    whole = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("id"),
        fingerprint_column("text", shingle_words).alias("fp"),
    )
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("fp") == F.col("kept_fp"))
    return whole.join(chosen, same).dropDuplicates(["id", "fp"]).select("document.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )
