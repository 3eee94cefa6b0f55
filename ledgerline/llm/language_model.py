"""Stupid-backoff language-model scores of documents, computed with joins.

The model is the corpus itself: tables of word and word-pair counts over all documents.
The score of a word after another is the pair's count divided by the first word's, or, if
no other document has the pair, 0.4 times the word's share of the corpus. A document's own
occurrences of a pair don't count for it, so text that nothing else resembles scores low.

Documents are dealt into blocks of about two million words. Each block lists its distinct
words and pairs once, packed by hash range; the ranges are counted over all blocks, and the
counts go back to the blocks, which sum the scores per document. A pair that every document
has is therefore one entry per block, not one per document, and no task holds the words of
the whole corpus. Words and pairs are told apart by 64-bit hashes.

Defined cases: null and empty texts have no words and a null score; rows with the same id
are scored as one document; words are runs between white space, in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

BACKOFF = 0.4
BEGIN = xxh3_64_intdigest(b"\n")  # stands before the first word
BLOCK_WORDS = 2_000_000  # bounds what one task holds
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd; tells a pair from the same words in reverse


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all pairs of ``texts``, and how many pairs each text has.

    A text's words follow the mark of its beginning, so it has one more of them than pairs.
    """
    hashes, sizes = [], []
    for text in texts:
        words = _words(text.as_py())
        hashes.append(np.fromiter([BEGIN, *map(xxh3_64_intdigest, words)], np.uint64, len(words) + 1))
        sizes.append(len(words))
    words, sizes = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array(sizes, np.int64)
    second = _seconds(sizes)
    return words, words[second - 1] * SPREAD + words[second], sizes


def _seconds(sizes: np.ndarray) -> np.ndarray:
    """Where the second word of each pair stands among all words."""
    return np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1), sizes)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, each beginning at one of ``starts``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values)
    )


def count_words(docs: DataFrame, text: str = "text") -> int:
    """Words of all documents, with the marks of their beginnings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(1 + len(_words(value.as_py())) for batch in batches for value in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])

    return docs.select(text).mapInArrow(count, "n bigint").agg(F.sum("n")).first()[0] or 0


def gram_counts(blocks: DataFrame, n_ranges: int) -> DataFrame:
    """Rows (block, part, counts): corpus-wide counts of each block's distinct words and pairs.

    ``part`` numbers the ranges of hashes; ``counts`` follows the order of the block's hashes
    in that range.
    """
    width = (1 << 64) // n_ranges + 1

    def distinct_grams(table: pa.Table) -> pa.Table:
        words, pairs, _ = _grams(table["text"])
        grams, n = np.unique(np.concatenate([words, pairs]), return_counts=True)
        parts, starts = np.unique(grams // np.uint64(width), return_index=True) if n_ranges > 1 else (
            np.zeros(1, np.uint64), np.zeros(1, np.int64)
        )
        block = table["block"][0].as_py()
        return pa.table({
            "block": pa.array(np.full(len(parts), block, np.int64)),
            "part": pa.array(parts.astype(np.int64)),
            "grams": _lists(grams.view(np.int64), starts),
            "n": _lists(n.astype(np.int32), starts),
        })

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = table["grams"].combine_chunks()
        _, at = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        total = np.bincount(at, weights=table["n"].combine_chunks().flatten().to_numpy())
        starts = grams.offsets.to_numpy()[:-1] - grams.offsets[0].as_py()
        counts = _lists(total[at].astype(np.int64), starts)
        return pa.table({"block": table["block"], "part": table["part"], "counts": counts})

    return (
        blocks.groupBy("block")
        .applyInArrow(distinct_grams, "block bigint, part bigint, grams array<bigint>, n array<int>")
        .groupBy("part")
        .applyInArrow(count, "block bigint, part bigint, counts array<bigint>")
    )


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_words, score): the mean logarithm of the words' scores."""
    n_words = count_words(docs, text)
    n_blocks = 1 + n_words // BLOCK_WORDS
    all_words = float(np.log(max(1, n_words)))

    def score(texts: pa.Table, counted: pa.Table) -> pa.Table:
        words, pairs, sizes = _grams(texts["text"])
        grams, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        n_grams, word_at, pair_at = len(grams), at[: len(words)], at[len(words) :]
        del words, pairs, grams
        counts = counted.sort_by("part")["counts"].combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        # a document's own occurrences of each of its pairs
        _, same, own = np.unique(row * n_grams + pair_at, return_inverse=True, return_counts=True)
        elsewhere = counts[pair_at] - own[same]
        del same, own
        second = _seconds(sizes)
        scores = np.where(
            elsewhere > 0,
            np.log(np.maximum(elsewhere, 1)) - np.log(counts[word_at[second - 1]]),
            np.log(BACKOFF) + np.log(counts[word_at[second]]) - all_words,
        )
        total = np.bincount(row, weights=scores, minlength=len(sizes)).astype(float)
        return pa.table({"doc_id": texts["doc_id"], "n_words": sizes, "total": total})

    key = F.xxhash64(doc_id, text)  # rows without an id are spread too
    blocks = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
        F.pmod(key, F.lit(n_blocks)).cast("long").alias("block"),
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    return (
        blocks.groupBy("block")
        .cogroup(gram_counts(blocks, n_blocks).groupBy("block"))
        .applyInArrow(score, f"doc_id {kind}, n_words bigint, total double")
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
        .select(
            F.col("doc_id").alias(doc_id),
            "n_words",
            F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score"),
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
