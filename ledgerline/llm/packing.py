"""Packs documents into training sequences, next to documents on the same subject.

A model that reads related documents in one sequence learns to use its context. Each
sequence starts from a seed document. A BM25 inverted index returns the unused documents most
like it, and they fill the sequence in that order. The document that crosses the end is cut
there, and its rest seeds the next sequence.

The index is sharded: a shard is a run of about ``SHARD`` tokens of documents in one
partition, indexed and packed on its own, so packing moves no data and its memory is bounded.
Document frequencies and lengths cover the whole corpus; terms are token ids, so these
statistics are never larger than the vocabulary. A shard fills whole sequences and cuts its last tokens into
sequences of falling powers of two, which need no padding.

Tokens are those of a tokenizer file for BPE with word ends, whose words never reach across
white space. Parts of a text between spaces are encoded once per worker and remembered. Parts of plain
Latin characters go through tiktoken, which is several times faster, with the ranks of the
file; all others go through the file's own library. Both give the same ids.

Defined cases: a null text is empty, and an empty text holds the end token only; documents of
any length are cut over as many sequences as they need; repeated rows are each packed; equal
scores keep the order of the table; an empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.token_counts import byte_of_character
from ledgerline.session import fresh_dir

SHARD = 4_000_000  # tokens
QUERY_TERMS = 64  # terms of a seed that describe it best, by their own BM25 weight
K1, B = 1.2, 0.75  # the usual BM25 parameters
REMEMBERED = 1_000_000  # parts of texts whose ids one worker remembers
WORD_END = "\x01"
# the split pattern of BPE vocabularies with word ends
WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
PLAIN = re.compile("[!-~À-ÖØ-öø-ɏ]*")  # without characters whose class or case libraries dispute


@cache
def text_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function giving a text's ids, as ``number_type``, without special tokens around them.

    A Python worker keeps it, with what it remembers, for its next tasks.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    parsed, number = json.loads(tokenizer_json), number_type(tokenizer_json)
    special = [token["content"] for token in parsed["added_tokens"]]
    to_byte, end = byte_of_character(), parsed["model"]["end_of_word_suffix"]
    fast = tiktoken.Encoding(
        "word_ends",
        pat_str=rf"[^{WORD_END}\n]+{WORD_END}|\n",
        mergeable_ranks={
            bytes(map(to_byte.__getitem__, token.removesuffix(end)))
            + WORD_END.encode() * token.endswith(end): rank
            for token, rank in parsed["model"]["vocab"].items()
        },
        special_tokens={},
    )
    between = fast.encode_ordinary("\n")[0]
    known: dict[str, bytes] = {}

    def learn(parts: set[str]) -> None:
        plain = [part for part in parts if PLAIN.fullmatch(part)]
        words = WORD.sub(rf"\g<0>{WORD_END}", "\n".join(plain).lower())
        ids = np.array(fast.encode_ordinary(words), number)
        ends, found = np.flatnonzero(ids == between) * ids.itemsize, ids.tobytes()
        starts = [0, *(ends + ids.itemsize).tolist()]
        for part, first, last in zip(plain, starts, [*ends.tolist(), len(found)]):
            known[part] = found[first:last]
        others = [part for part in parts if not PLAIN.fullmatch(part)]
        for part, encoding in zip(others, tokenizer.encode_batch(others, add_special_tokens=False)):
            known[part] = np.array(encoding.ids, number).tobytes()

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, number).tobytes()
        parts = text.replace("\n", " ").split(" ")
        missing = set(parts).difference(known)
        if missing and len(known) + len(missing) > REMEMBERED:
            known.clear()
            missing = set(parts)
        if missing:
            learn(missing)
        return b"".join(map(known.__getitem__, parts))

    return encode


def number_type(tokenizer_json: str) -> str:
    """The smallest unsigned type, little-endian, for a tokenizer's ids."""
    parsed = json.loads(tokenizer_json)
    largest = max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])
    return "<u2" if largest < 2**16 else "<u4"


def encoded_documents(docs: DataFrame, tokenizer_json: str, end_token: int) -> DataFrame:
    """Rows (doc_id, ids): the ids of each document's text and the end token, as ``number_type``."""
    shared_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one vocabulary file
    end = np.array([end_token], number_type(tokenizer_json)).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared_json.value)
        for batch in batches:
            ids = [encoder(text or "") + end for text in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, ids binary")


def terms_in(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of a document in order, with their counts."""
    ordered = np.sort(ids, kind="stable")  # a radix sort for 16-bit ids
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def corpus_statistics(encoded: DataFrame, number: str) -> tuple[int, float, np.ndarray]:
    """Number of documents, their mean length and the document frequency of each token id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2**16, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                terms, _ = terms_in(np.frombuffer(ids.as_buffer(), number))
                if terms[-1] >= len(found):
                    found = np.append(found, np.zeros(int(terms[-1]) + 1 - len(found), np.int64))
                found[terms] += 1
        used = np.flatnonzero(found)
        yield pa.record_batch([pa.array(used), pa.array(found[used])], names=["term", "documents"])

    rows = encoded.select("ids").mapInArrow(count, "term bigint, documents bigint")
    frequencies = rows.groupBy("term").agg(F.sum("documents").alias("documents")).toPandas()
    size, n_bytes = encoded.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    documents = np.zeros(int(frequencies["term"].max()) + 1 if size else 1)
    documents[frequencies["term"]] = frequencies["documents"]
    return size, (n_bytes or 1) / np.dtype(number).itemsize / max(size, 1), documents


class Index:
    """A BM25 inverted index over the documents of a shard."""

    def __init__(self, documents: list[np.ndarray], weight: np.ndarray, mean_length: float):
        found = [terms_in(ids) for ids in documents]
        terms = np.concatenate([terms for terms, _ in found])
        counts = np.concatenate([counts for _, counts in found]).astype(float)
        sizes = np.array([len(terms) for terms, _ in found])
        lengths = np.array([len(ids) for ids in documents])
        norm = np.repeat(K1 * (1 - B + B * lengths / mean_length), sizes)
        scores = weight[terms] * counts * (K1 + 1) / (counts + norm)
        self.n = len(documents)
        self.terms = np.split(terms, np.cumsum(sizes)[:-1])
        self.scores = np.split(scores, np.cumsum(sizes)[:-1])
        order = np.argsort(terms, kind="stable")
        self.documents = np.repeat(np.arange(self.n), sizes)[order]
        self.postings = scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weight) + 1))

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """The unused documents that share terms with ``seed``, the most similar first."""
        best = np.argsort(-self.scores[seed], kind="stable")[:QUERY_TERMS]
        lists = [slice(self.starts[t], self.starts[t + 1]) for t in self.terms[seed][best]]
        total = np.bincount(
            np.concatenate([self.documents[part] for part in lists]),
            np.concatenate([self.postings[part] for part in lists]),
            minlength=self.n,
        )
        total[used] = 0
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


def sequence_sizes(tokens: int, length: int) -> list[int]:
    """Full sequences, then the powers of two that make up the rest."""
    rest = tokens % length
    powers = [1 << bit for bit in reversed(range(length.bit_length())) if rest >> bit & 1]
    return [length] * (tokens // length) + powers


def packed_shard(
    documents: list[np.ndarray], index: Index, length: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, size, sequence, offset) that hold every token of a shard once."""
    used, first_unused = np.zeros(len(documents), bool), 0
    current, start = None, 0  # the document being placed, and how much of it has been
    for sequence, room in enumerate(sequence_sizes(sum(map(len, documents)), length)):
        offset, nearest = 0, None
        while offset < room:
            if current is None:
                current = next((at for at in nearest or () if not used[at]), None)
                if current is None:  # nothing is like the seed, so another one follows
                    while used[first_unused]:
                        first_unused += 1
                    current, nearest = first_unused, None
                used[current], start = True, 0
            size = min(room - offset, len(documents[current]) - start)
            if nearest is None and offset + size < room:
                nearest = iter(index.neighbours(current, used).tolist())
            yield current, start, size, sequence, offset
            start, offset = start + size, offset + size
            if start == len(documents[current]):
                current = None


def packed_documents(
    docs: DataFrame, tokenizer_path: str, end_token: int, length: int = 4096
) -> DataFrame:
    """Rows (doc_id, start, ids, doc_tokens, sequence_id, offset), one per piece of a document.

    ``docs`` has (doc_id, text). ``ids`` are 32-bit little-endian numbers, as training
    files hold them; a sequence is its pieces in order of their offset.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    number = number_type(tokenizer_json)
    path = fresh_dir(spark, "packing")
    encoded_documents(docs, tokenizer_json, end_token).write.parquet(path)
    encoded = spark.read.parquet(path)
    size, mean_length, frequencies = corpus_statistics(encoded, number)
    weight = np.log1p((size - frequencies + 0.5) / (frequencies + 0.5))
    statistics = spark.sparkContext.broadcast((mean_length, weight))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean_length, weight = statistics.value
        next_sequence = TaskContext.get().partitionId() << 33
        for names, documents in shards(batches, number):
            pieces = list(packed_shard(documents, Index(documents, weight, mean_length), length))
            at, start, sizes, sequence, offset = map(np.array, zip(*pieces))
            ids = [
                documents[document][first : first + n].astype("<u4").tobytes()
                for document, first, n, _, _ in pieces
            ]
            tokens = np.array([len(document) for document in documents])
            columns = {
                "doc_id": names.take(pa.array(at)), "start": start, "ids": pa.array(ids, pa.binary()),
                "doc_tokens": tokens[at], "sequence_id": sequence + next_sequence, "offset": offset,
            }
            yield pa.record_batch(columns)
            next_sequence += int(sequence[-1]) + 1

    return encoded.mapInArrow(
        pack,
        "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )


def shards(
    batches: Iterator[pa.RecordBatch], number: str
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Runs of about ``SHARD`` tokens of documents: their doc_ids and ids."""
    names, documents, tokens = [], [], 0
    for batch in batches:
        for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            names.append(name)
            documents.append(np.frombuffer(ids, number))
            tokens += len(documents[-1])
            if tokens >= SHARD:
                yield pa.array(names, pa.int64()), documents
                names, documents, tokens = [], [], 0
    if documents:
        yield pa.array(names, pa.int64()), documents


def packed_corpus(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, end_token: int = 2
) -> DataFrame:
    """``documents`` packed into sequences of 4096 tokens, each piece with its ids' checksum.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path, end_token)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
