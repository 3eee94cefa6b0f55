"""Toxicity scores from a counterfactually regularised linear classifier.

A logistic model over hashed words and word beginnings learns from labelled documents.
Every training text that names an identity group is also rewritten with the other groups
of the same kind, and the fit penalises the squared change of the score for every such
rewriting by itself, so changes in opposite directions don't make up for each other. The weight of a label therefore cannot settle on the group's name, which is
what makes plain classifiers flag neutral mentions.

The fit runs on the driver over a bounded sample of labelled rows; scoring is one pass
over the documents without a shuffle.

Defined cases: a null or empty text gets the model's base rate as its score; repeated
documents are scored each; labels that are null are not learned from; without any usable
label every score is 0.5. Other columns of the input don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashed_text import (
    WORD_CACHE,
    SparseRows,
    bounded_sample,
    minimise,
    slot,
    sparse_column,
)

# Terms that name people by group; one line holds terms that can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def word_slots(word: str, dims: int) -> list[int]:
    """Slots of a word and of its first 4, 5 and 6 letters, which inflected forms share."""
    return [slot(word, dims), *(slot(f"^{word[:n]}", dims) for n in (4, 5, 6) if len(word) > n)]


def word_vector(words: set[str], dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts over distinct words, divided by the root of the number of words."""
    found = [s for w in words for s in word_slots(w, dims)]
    slots, counts = np.unique(np.array(found, dtype=np.int32), return_counts=True)
    return slots, (counts / max(1.0, len(words)) ** 0.5).astype(np.float32)


def swaps(words: set[str], groups: Sequence[Sequence[str]]) -> list[set[str]]:
    """The word sets after replacing each identity term by each other one of its group."""
    return [
        (words - {term}) | {other}
        for group in groups
        for term in group
        if term in words
        for other in group
        if other != term
    ]


def swap_changes(text: str, groups: Sequence[Sequence[str]], dims: int) -> list[dict]:
    """For each swapped version of a text, the slots that differ and by how much."""
    words, changes = set(WORD.findall(text.lower())), []
    for version in swaps(words, groups):
        (new, plus), (old, minus) = word_vector(version, dims), word_vector(words, dims)
        slots, at = np.unique(np.concatenate([new, old]), return_inverse=True)
        moved = np.bincount(at, np.concatenate([plus, -minus])).astype(np.float32)
        differs = moved != 0
        if differs.any():
            changes.append({"slots": slots[differs], "values": moved[differs]})
    return changes


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    dims: int = 1 << 16,
    ridge: float = 1e-6,
    swap_penalty: float = 10.0,
    steps: int = 50,
) -> ToxicityModel:
    """Fit on every row of ``labelled``, which the caller has bounded in size."""

    def original(value: str) -> tuple[np.ndarray, np.ndarray]:
        return word_vector(set(WORD.findall(value.lower())), dims)

    @F.pandas_udf("array<struct<slots: array<int>, values: array<float>>>")
    def changes_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: swap_changes(value or "", identity_terms, dims))

    table = (
        labelled.where(F.col(label).isNotNull())
        .select(
            F.col(label).cast("double").alias("label"),
            sparse_column(text, original).alias("original"),
            changes_of(text).alias("changes"),
        )
        .toArrow()
    )
    if not table.num_rows:
        return ToxicityModel(np.zeros(dims), 0.0)
    rows = SparseRows.from_arrow(table["original"])
    changes = SparseRows.from_arrow(pc.list_flatten(table["changes"]))
    wanted = table["label"].to_numpy()
    swapped = max(1, changes.n)

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = x[:-1], x[-1]
        margin = rows.dot(weights) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - wanted) / rows.n
        moved = changes.dot(weights)
        value = np.mean(np.logaddexp(0, margin) - wanted * margin)
        value += ridge / 2 * weights @ weights + swap_penalty / 2 * (moved @ moved) / swapped
        gradient = rows.transposed_dot(error, dims) + ridge * weights
        gradient += swap_penalty * changes.transposed_dot(moved, dims) / swapped
        return float(value), np.append(gradient, error.sum())

    x = minimise(loss, np.zeros(dims + 1), steps)
    return ToxicityModel(x[:-1], float(x[-1]))


def toxicity_score(model: ToxicityModel, text: str = "text") -> F.Column:
    """Probability that a text is toxic, over the whole text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, dims, known = model.weights.tolist(), len(model.weights), {}
        for texts in batches:
            margins = np.zeros(len(texts))
            for i, value in enumerate(texts):
                words = set(WORD.findall((value or "").lower()))
                if len(known) > WORD_CACHE:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = sum(weights[s] for s in word_slots(word, dims))
                margins[i] = sum(map(known.__getitem__, words)) / max(1, len(words)) ** 0.5
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins + model.bias, -30, 30))))

    return score(F.col(text))


def toxicity_report(
    spark: SparkSession, data_dir: str, max_labelled: int = 6_000, threshold: float = 0.3
) -> DataFrame:
    """Toxicity of every document, learned from at most ``max_labelled`` labelled ones.

    A quarter of the documents, chosen by a hash of their id, is never learned from
    (``held_out``), so their scores show how the model does on new text.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(~held_out & F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
    )
    sample = bounded_sample(labels, ["doc_id", "toxic"], max_labelled)
    model = fit_toxicity(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
