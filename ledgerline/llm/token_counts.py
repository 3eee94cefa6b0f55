"""Token counts of documents, with a cache keyed by content and tokenizer.

A text's count never changes for one tokenizer, so it is stored under the digests of both.
A run looks up the distinct digests of its documents, encodes one text for each digest
the cache lacks, appends those counts and joins all counts to the documents. Copies of a
text, within a run or across runs, are encoded once. The cache is a Parquet folder on
shared storage; a run that stops before its append leaves it as it was, and counts that
two concurrent runs both append are equal, so either serves.

Encoding uses tiktoken with the ranks in the tokenizer file, several times faster than the
library the file is made for and equal in result on Latin text. Texts with other
characters, where the Unicode tables of the two might differ, and very long texts go
through the file's own library.

Defined cases: a null text counts as empty, with zero tokens; repeated rows are each
reported; an empty table gives no rows and appends nothing.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.skew import dealt_anew
from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import read_if_exists

CACHE_SCHEMA = "tokenizer binary, content binary, n_tokens bigint"
# the split pattern of byte-level BPE vocabularies of this family
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BEYOND_LATIN = re.compile("[^\t\n\r -~¡-ɏ]")
LONG = 1_000_000  # characters


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function counting the tokens of a text as the byte-level BPE ``tokenizer_json`` does."""
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parsed = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    to_byte = byte_of_character()
    fast = tiktoken.Encoding(
        "byte_level",
        pat_str=SPLIT,
        mergeable_ranks={
            bytes(map(to_byte.__getitem__, token)): rank
            for token, rank in parsed["model"]["vocab"].items()
            if token not in special
        },
        special_tokens=special,
    )

    def count(text: str) -> int:
        if len(text) > LONG or BEYOND_LATIN.search(text):
            return len(tokenizer.encode(text, add_special_tokens=False))
        return len(fast.encode(text, allowed_special="all"))

    return count


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text"
) -> DataFrame:
    """``docs`` reduced to (doc_id, n_bytes, n_tokens); new counts are appended to the cache."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    version = F.lit(hashlib.sha256(tokenizer_json.encode()).digest())
    shared_json = spark.sparkContext.broadcast(tokenizer_json)  # one vocabulary file

    @F.pandas_udf("long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(shared_json.value)
        for texts in batches:
            yield pd.Series([count(t) for t in texts], dtype="int64")

    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    misses = docs.groupBy(digest.alias("content")).agg(F.any_value(content).alias("text"))
    cached = read_if_exists(spark, cache_dir, CACHE_SCHEMA)
    if cached is not None:
        known = cached.where(F.col("tokenizer") == version).select("content")
        misses = misses.join(known, "content", "left_anti")
    misses.select(
        version.alias("tokenizer"), "content", encode("text").alias("n_tokens")
    ).write.mode("append").parquet(cache_dir)

    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
        .where(F.col("tokenizer") == version)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    keyed = docs.select("doc_id", F.octet_length(content).alias("n_bytes"), digest.alias("content"))
    return keyed.join(dealt_anew(counts), "content").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "n_tokens"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Tokens per document and whether they exceed ``limit``.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    Without ``cache_dir`` the run keeps a cache of its own; name one to share counts
    between runs.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(docs, tokenizer_path, cache_dir or fresh_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
