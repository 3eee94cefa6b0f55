"""Find benchmark items inside documents by MinHash containment search.

Containment is the share of an item's five-word shingles that a document has anywhere in
its text. The search has three steps:

1. Reduce each document to the shingles that occur in the benchmark at all. This keeps
   every item's containment as it is and makes long documents as small as what they share
   with the benchmark. A bit filter of fixed size, the same for a benchmark of any length,
   does the reduction; what it lets through by accident does no harm.
2. Partition the reduced documents by size. An item contained in a document of a partition
   has at least a certain Jaccard similarity with it, which sets how many MinHash values
   the partition needs to share one with the item almost surely.
3. Count the shared shingles of the documents and items that share a MinHash value, and
   keep the pairs whose exact containment reaches the threshold.

Words are runs of letters and digits in lower case. Defined cases: a text of fewer than
five words is one shingle, so it is only found in an equally short text; null and empty
texts have no shingles and match nothing; an id that occurs in several rows has the items
of each of them, and rows without an id count as one id, null; an empty benchmark matches nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.operators.skew import dealt_anew
from ledgerline.session import shared_root

WORD = re.compile(r"\w+")
FILTER_BITS = 26  # the filter has 2 ** 26 bits, 8 MB, whatever the benchmark's size
LARGEST_CLASS = 8  # documents sharing up to 511 shingles are found by MinHash values
MISS = 1e-4  # highest chance that a contained item shares no MinHash value
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that multiplying by its powers loses no bits


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hashes of the word shingles of a text, in order."""
    words = WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, [w.encode("utf-8", "surrogatepass") for w in words]),
        dtype=np.uint64, count=len(words),
    )
    width = min(width, len(words))
    n, total = len(words) - width + 1, np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        total = (total ^ hashes[at : at + n]) * np.uint64(MULTIPLIER)
        total ^= total >> np.uint64(29)
    return total


def _shingle_sets(
    docs: DataFrame, key: str, text: str, width: int, packed_filter: Broadcast | None = None
) -> DataFrame:
    """Rows (key, shingles): distinct shingle hashes per row, only those in the filter if given."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if packed_filter is None else packed_filter.value
        for batch in batches:
            keys, found = [], []
            for at, value in enumerate(batch.column(1)):
                hashes = shingle_hashes(value.as_py() or "", width)
                if bits is not None:
                    slots = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    hashes = hashes[(bits[slots >> 3] >> (slots & 7)) & 1 == 1]
                if len(hashes):
                    keys.append(at)
                    found.append(np.unique(hashes).view(np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(keys)), pa.array(found, pa.list_(pa.int64()))],
                    ["key", "shingles"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"key {kind}, shingles array<bigint>")


def _bit_filter(sets: DataFrame) -> np.ndarray:
    """The filter's bytes; Spark gathers the set bits by byte, at most one row for each."""
    slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    filled = (
        sets.select(F.explode("shingles").alias("shingle"))
        .select(F.shiftright(slot, 3).cast("int").alias("byte"), (slot % 8).alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit as int))")).alias("bits"))
        .toArrow()
    )
    packed = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    packed[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return packed


def hashes_needed(doc_class: int, item_class: int, threshold: float) -> int:
    """MinHash values by which a document finds an item that it contains.

    Class c holds sets of ``2 ** c`` up to twice as many shingles; the count fits the
    largest document and the smallest item of the classes.
    """
    doc_size, item_size = 2 ** (doc_class + 1), 2**item_class
    shared = max(1.0, threshold * item_size)
    similarity = min(0.999, shared / max(shared, doc_size + item_size - shared))
    return math.ceil(math.log(MISS) / math.log(1 - similarity))


def min_hashes(shingles: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest value under each of ``count`` hash functions, and the shingle that has it."""
    seeds = np.random.default_rng(5).integers(0, 1 << 63, (count, 2), dtype=np.uint64)
    values = np.empty(count, np.uint64)
    owners = np.empty(count, np.uint64)
    for i in range(count):
        hashed = (shingles ^ seeds[i, 0]) * (seeds[i, 1] | np.uint64(1))
        at = int((hashed ^ (hashed >> np.uint64(32))).argmin())
        values[i], owners[i] = hashed[at], shingles[at]
    return values, owners


def _bucket(values: np.ndarray, item_class: int) -> np.ndarray:
    """Join keys of MinHash values: one space for each item class and hash function."""
    place = np.arange(1, len(values) + 1, dtype=np.uint64) * np.uint64(64) + np.uint64(item_class)
    return (values ^ (place * np.uint64(MULTIPLIER))).view(np.int64)


def _with_buckets(sets: DataFrame, side: str, item_classes: list[int], threshold: float):
    """Adds the keys under which ``sets`` (key, shingles) of documents and items meet.

    Documents above the largest class, which share hundreds of shingles with the
    benchmark, look up every shingle instead; items answer with those that are smallest
    under a few hash functions.
    """

    def keys(values: np.ndarray) -> np.ndarray:
        size_class = len(values).bit_length() - 1
        if side == "items":
            count = hashes_needed(LARGEST_CLASS, size_class, threshold)
            hashed, owners = min_hashes(values, count)
            few = math.ceil(math.log(MISS) / math.log(1 - min(threshold, 0.999)))
            return np.concatenate([_bucket(hashed, size_class), np.unique(owners[:few]).view("i8")])
        if size_class > LARGEST_CLASS:
            return values.view(np.int64)
        counts = [hashes_needed(size_class, c, threshold) for c in item_classes]
        hashed, _ = min_hashes(values, max(counts))
        return np.concatenate([_bucket(hashed[:n], c) for n, c in zip(counts, item_classes)])

    @F.pandas_udf("array<bigint>")
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sets in batches:
            yield pd.Series([keys(np.asarray(s, np.int64).view(np.uint64)) for s in sets])

    return sets.select("key", F.explode(buckets("shingles")).alias("bucket"))


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Rows (doc_id, item_id, containment) for every item found in a document."""
    spark = docs.sparkSession
    shared_root(spark)  # checkpoints go to the shared folder

    def numbered(sets: DataFrame, name: str) -> DataFrame:  # ids may be null, row numbers not
        sets = sets.withColumnRenamed("key", name)
        return sets.withColumn("key", F.monotonically_increasing_id()).checkpoint(eager=True)

    wanted = numbered(_shingle_sets(items, item_id, text, width), "item_id")
    packed = spark.sparkContext.broadcast(_bit_filter(wanted))  # a fixed size
    have = numbered(_shingle_sets(docs, doc_id, text, width, packed), "doc_id")
    size_class = F.floor(F.log2(F.size("shingles"))).cast("int")
    classes = [r[0] for r in wanted.select(size_class).distinct().collect()]  # 30 at most

    pairs = (
        _with_buckets(have, "documents", classes, threshold).withColumnRenamed("key", "doc")
        .join(
            dealt_anew(_with_buckets(wanted, "items", classes, threshold))
            .withColumnRenamed("key", "item"),
            "bucket",
        )
        .select("doc", "item")
        .distinct()
    )
    items_found = wanted.select(F.col("key").alias("item"), "item_id", F.col("shingles").alias("sought"))
    shared = F.size(F.array_intersect("shingles", "sought")) / F.size("sought")
    return (
        dealt_anew(pairs)
        .join(have.withColumnRenamed("key", "doc"), "doc")
        .join(items_found, "item")
        .select("doc_id", "item_id", shared.alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy(F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id))
        .agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that contain an item; equal texts share one search."""
    digest = F.sha2("text", 256)
    texts = docs.select(digest.alias("digest"), "text")
    found = contained_items(texts, items, doc_id="digest").select("digest").distinct()
    return docs.join(found, digest == found.digest, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the share of the item that is there."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contained_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
