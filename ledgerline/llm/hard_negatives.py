"""Hard negatives for contrastive training, searched in a packed R-tree.

For an anchor row, the most similar rows of its own label are its positives. The hard
negatives of a positive are the rows of other labels that score highest without coming
too close to the positive: at least ``low`` and at most ``high`` percent of its score.

All rows are packed by sort-tile-recursive order: sorted by label, cut into slabs of their
first coordinate and sorted by the second within a slab, they fill pages; the rows of a
page are tiled on in the same manner over the next coordinates and fill leaves. The box
around a leaf bounds each coordinate, hence the inner product of any query with the rows in it. A
search takes leaves from a queue, best bound first. It skips boxes outside the score window
and ends when no box can reach the k-th best row found so far. The search starts
with the k-th best row of a bounded sample as that mark, so pages without good rows are left
at their boxes. The sample only saves time; every page is searched and results are exact.

Queries travel in blocks and meet every page, one block and one page at a time. No task
holds more than those, whatever rows share a label or a vector.

Components are multiplied by ``scale`` and rounded down to integers. Scores are exact while
they fit into 64 bits.

Defined cases: rows without id or label, and vectors that are null, empty or hold null or
non-finite components take no part; vectors of different lengths are never compared; equal
scores go by the smaller id; a repeated row is a row of its own, though no row is a positive of
its own id; anchors without positives, or positives without negatives, give no rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_root

PAGE = 8192  # rows of a page
LEAF = 128  # rows of a leaf
BLOCK = 1024  # queries that visit a page together
SAMPLE = 4096  # rows that give the first mark to beat
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``a`` with those of ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def tiled(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """The leaves of a page as row numbers, in sort-tile-recursive order."""
    levels = max(1, min(vectors.shape[1], math.ceil(math.log2(max(2, len(vectors) / leaf)))))

    def cut(rows: np.ndarray, level: int) -> list[np.ndarray]:
        leaves = math.ceil(len(rows) / leaf)
        if leaves <= 1:
            return [rows]
        slabs = math.ceil(leaves ** (1 / max(1, levels - level)))
        rows = rows[np.argsort(vectors[rows, level % vectors.shape[1]], kind="stable")]
        per_slab = math.ceil(leaves / slabs) * leaf
        return [
            found
            for start in range(0, len(rows), per_slab)
            for found in cut(rows[start : start + per_slab], level + 1)
        ]

    return cut(np.arange(len(vectors)), 0)


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs(batch: pa.RecordBatch, keys: list[str], most: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal keys, at most ``most`` together."""
    values = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    changes = [np.flatnonzero(value[1:] != value[:-1]) + 1 for value in values]
    starts = sorted({0, *np.concatenate(changes).tolist()}) if batch.num_rows else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        for at in range(start, end, most):
            yield batch.slice(at, min(most, end - at))


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.array([value.ravel() for value in values], pa.list_(pa.int64()))


def packed_pages(items: DataFrame) -> DataFrame:
    """The tree over ``items`` (id, label, vector): a row for each page with its leaves' boxes."""
    first, second = F.element_at("vector", 1), F.try_element_at("vector", F.lit(2))
    slabs = math.ceil(math.sqrt(items.count() / PAGE))
    cuts = []
    if slabs > 1:
        parts = [part / slabs for part in range(1, slabs)]
        cuts = items.agg(F.percentile_approx(first, parts).alias("cuts")).first()["cuts"]
    slab = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < first))
    order = ["size", "label", "slab", "second", "id"]
    sorted_rows = (
        items.select(
            "id", "label", "vector", F.size("vector").alias("size"), slab.alias("slab"),
            second.alias("second"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in _runs(batch, ["size", "label"], PAGE):
                vectors, ids = _matrix(page["vector"]), page["id"].to_numpy()
                leaves = tiled(vectors)
                order = np.concatenate(leaves)
                starts = np.cumsum([0, *map(len, leaves[:-1])])
                low = np.minimum.reduceat(vectors[order], starts)
                high = np.maximum.reduceat(vectors[order], starts)
                parts = [ids[order], vectors[order], starts, low, high]
                yield pa.record_batch(
                    [page["size"][:1], page["label"][:1], *(_lists([part]) for part in parts)],
                    names=["size", "label", "ids", "vectors", "starts", "low", "high"],
                )

    arrays = ", ".join(f"{name} array<bigint>" for name in ("ids", "vectors", "starts", "low", "high"))
    return sorted_rows.mapInArrow(pack, f"size int, label bigint, {arrays}")


def search_leaves(
    query: np.ndarray, own: int, low: int, high: int, mark: int, k: int,
    page: tuple[np.ndarray, np.ndarray, np.ndarray], lower: np.ndarray, upper: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` rows of a page (ids, vectors, starts) with a score from ``low`` to ``high``.

    ``lower`` and ``upper`` bound the scores in each leaf; rows below ``mark`` don't matter.
    """
    ids, vectors, starts = page
    ends = [*starts[1:], len(ids)]
    queue = [
        (-min(int(upper[leaf]), high), leaf)
        for leaf in np.flatnonzero((upper >= max(low, mark)) & (lower <= high)).tolist()
    ]
    heapq.heapify(queue)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while queue and -queue[0][0] >= mark:
        leaf = heapq.heappop(queue)[1]
        rows = slice(starts[leaf], ends[leaf])
        scores = products(query[None], vectors[rows])[0]
        fits = (scores >= max(low, mark)) & (scores <= high) & (ids[rows] != own)
        if fits.any():
            best_ids = np.append(best_ids, ids[rows][fits])
            best = np.append(best, scores[fits])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                mark = max(mark, int(best[-1]))
    return best_ids, best


def best_matches(
    pages: DataFrame, sample: list, queries: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Rows (query, id, score, rank): the best ``k`` rows in the score window of each query.

    ``queries`` has (query, own, label, vector, low, high). Rows with the id ``own`` don't
    count, and either only the rows with the query's label do or only all others.
    """

    def marks(block: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        rows = [row for row in sample if len(row.vector) == vectors.shape[1]]
        if len(rows) < k:
            return np.full(len(vectors), LOWEST)
        column = {name: block[name].to_numpy()[:, None] for name in ("own", "label", "low", "high")}
        scores = products(vectors, np.array([row.vector for row in rows]))
        fits = (column["label"] == [row.label for row in rows]) == same_label
        fits &= (scores >= column["low"]) & (scores <= column["high"])
        fits &= column["own"] != [row.id for row in rows]
        return np.partition(np.where(fits, scores, LOWEST), len(rows) - k)[:, len(rows) - k]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query", "own", "label", "low", "high"]
        for batch in batches:
            for block in _runs(batch, ["size"], BLOCK):
                vectors = _matrix(block["vector"])
                parts = [*(block[name].to_numpy() for name in names), vectors, marks(block, vectors)]
                yield pa.record_batch(
                    [block["size"][:1], *(_lists([part]) for part in parts)],
                    names=["q_size", *(f"q_{name}" for name in [*names, "vectors", "mark"])],
                )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(at, 1) for batch in batches for at in range(batch.num_rows)):
            size = pair["size"][0].as_py()
            if size != pair["q_size"][0].as_py():
                continue
            part = {n: pair[n].flatten().to_numpy() for n in pair.schema.names if "size" not in n and n != "label"}
            wanted = np.flatnonzero((part["q_label"] == pair["label"][0].as_py()) == same_label)
            vectors = part["q_vectors"].reshape(-1, size)[wanted]
            low, high = part["low"].reshape(-1, size), part["high"].reshape(-1, size)
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            upper, lower = products(up, high) + products(down, low), products(up, low) + products(down, high)
            page = part["ids"], part["vectors"].reshape(-1, size), part["starts"]
            found = [
                search_leaves(
                    vectors[i], *(int(part[f"q_{name}"][at]) for name in ("own", "low", "high", "mark")),
                    k, page, lower[i], upper[i],
                )
                for i, at in enumerate(wanted)
            ]
            if found:
                query = np.repeat(part["q_query"][wanted], [len(ids) for ids, _ in found])
                columns = [query, *(np.concatenate(column) for column in zip(*found))]
                yield pa.record_batch(columns, names=["query", "id", "score"])

    arrays = ["query", "own", "label", "low", "high", "vectors", "mark"]
    # few partitions, as each of them meets each partition of the pages
    partitions = max(1, math.ceil(queries.count() / (64 * BLOCK)))
    blocks = (
        queries.withColumn("size", F.size("vector"))
        .repartition(partitions)
        .mapInArrow(pack, "q_size int, " + ", ".join(f"q_{n} array<bigint>" for n in arrays))
        .checkpoint(eager=True)
    )
    found = pages.crossJoin(blocks).mapInArrow(visit, "query bigint, id bigint, score bigint")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Each anchor's positives with their hard negatives, ranked from 1 for each positive.

    ``rows`` has (vec_id, label, embedding); ``anchors`` says which of them are anchors.
    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    shared_root(rows.sparkSession)  # checkpoints go to the shared folder
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    usable &= F.coalesce(~broken & (F.size("embedding") > 0), F.lit(False))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    items = rows.where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    pages = packed_pages(items).checkpoint(eager=True)
    sample = items.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    queries = (
        items.where("is_anchor")
        .select(F.monotonically_increasing_id().alias("query"), "id", "label", "vector")
        .checkpoint(eager=True)
    )
    everything = {"low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    positives = best_matches(
        pages, sample, queries.withColumnRenamed("id", "own").withColumns(everything),
        n_positives, same_label=True,
    )
    pairs = (
        queries.withColumnRenamed("id", "anchor_id")
        .join(positives.select("query", F.col("id").alias("positive_id"), "score"), "query")
        .select(
            F.monotonically_increasing_id().alias("query"), "anchor_id", "positive_id",
            F.col("score").alias("positive_score"), "label", "vector",
        )
        .checkpoint(eager=True)
    )
    # low * positive <= 100 * negative <= high * positive, as whole numbers
    bound = F.col("positive_score").cast("decimal(38,0)")
    windows = {
        "own": F.col("anchor_id"),
        "low": F.ceil(bound * low / 100).cast("long"),
        "high": F.floor(bound * high / 100).cast("long"),
    }
    negatives = best_matches(pages, sample, pairs.withColumns(windows), n_negatives, same_label=False)
    return pairs.join(negatives.withColumnRenamed("id", "negative_id"), "query").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``.

    Every seventh row counts under the next label, which gives each label rows that look
    like another's, as mislabelled data would.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
