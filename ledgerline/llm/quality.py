"""Document quality from an ordinal regression on graded ratings.

A cumulative-link model: every grade boundary is a threshold on one shared score, which
is linear in hashed word features, so grades keep their order and rare grades borrow
strength from the others. It gives each document an expected grade and the probability
of reaching a wanted grade; selection uses the latter.

Features are shares of a document's tokens: the token in lower case, its shape (case
pattern and punctuation) and whether it repeats the token before it. The fit runs on the
driver over a bounded sample of rated rows; scoring is one pass without a shuffle.

Defined cases: a null or empty text is scored as a text without features; null grades
are not learned from; with fewer than two grades in the sample there is nothing to
tell apart and every document reaches the wanted grade. Repeated rows are scored each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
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

REPEATED = "repeats the token before it"
SHAPES = (
    (re.compile(r"\d+"), "0"),
    (re.compile(r"[^\W\d_]+"), lambda m: _case(m.group())),
    (re.compile(r"(\W)\1+"), r"\1\1"),
)


@dataclass(frozen=True)
class QualityModel:
    """``grades`` in rising order and one threshold between each two of them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def _case(word: str) -> str:
    if word.islower():
        return "a"
    if word.isupper():
        return "A" if len(word) == 1 else "AA"
    return "Aa" if word[1:].islower() else "aA"


def token_slots(token: str, dims: int) -> tuple[int, int]:
    """Slots of a token's lower-case form and of its shape."""
    shape = token
    for pattern, replacement in SHAPES:
        shape = pattern.sub(replacement, shape)
    return slot(token.lower(), dims), slot(f"shape {shape}", dims)


def token_counts(text: str) -> tuple[Counter, int]:
    """How often each token occurs, and the number of tokens; repeats are counted apart."""
    tokens = text.split()
    counts = Counter(tokens)
    repeats = sum(map(str.__eq__, tokens, tokens[1:]))
    if repeats:
        counts[REPEATED] = repeats
    return counts, len(tokens)


def fit_quality(
    rated: DataFrame,
    text: str = "text",
    grade: str = "quality",
    dims: int = 1 << 15,
    ridge: float = 1e-5,
    steps: int = 50,
) -> QualityModel:
    """Fit on every row of ``rated``, which the caller has bounded in size."""

    def vector(value: str) -> tuple[np.ndarray, np.ndarray]:
        counts, n = token_counts(value)
        total = Counter()
        for token, count in counts.items():
            for s in token_slots(token, dims):
                total[s] += count / n
        return np.array(list(total), np.int32), np.array(list(total.values()), np.float32)

    table = (
        rated.where(F.col(grade).isNotNull())
        .select(F.col(grade).cast("double").alias("grade"), sparse_column(text, vector).alias("x"))
        .toArrow()
    )
    grades, level = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(dims), np.zeros(0), grades)
    rows, cuts = SparseRows.from_arrow(table["x"]), len(grades) - 1

    def boundaries(x: np.ndarray) -> np.ndarray:
        """Ordered thresholds: the first is free, every later one adds a positive step."""
        return np.cumsum(np.append(x[dims], np.exp(x[dims + 1 :])))

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights = x[:dims]
        score, cut = rows.dot(weights), np.concatenate([[-np.inf], boundaries(x), [np.inf]])
        upper, lower = _logistic(cut[level + 1] - score), _logistic(cut[level] - score)
        share = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / share / rows.n, lower * (1 - lower) / share / rows.n
        by_cut = np.bincount(level, low, cuts + 1)[1:] - np.bincount(level, up, cuts + 1)[:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        gradient = rows.transposed_dot(up - low, dims) + ridge * weights
        steps_ = np.exp(x[dims + 1 :])
        value = -np.mean(np.log(share)) + ridge / 2 * weights @ weights
        return float(value), np.concatenate([gradient, later[:1], later[1:] * steps_])

    at_most = np.cumsum(np.bincount(level))[:-1] / rows.n
    start = np.log(at_most / (1 - at_most))
    steps_start = np.log(np.maximum(np.diff(start), 1e-3))
    x = minimise(loss, np.concatenate([np.zeros(dims), start[:1], steps_start]), steps)
    return QualityModel(x[:dims], boundaries(x), grades)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def quality_scores(model: QualityModel, wanted_grade: float, text: str = "text") -> F.Column:
    """Struct of ``expected_grade`` and ``tail_probability``, that of ``wanted_grade`` or more."""

    @F.pandas_udf("expected_grade double, tail_probability double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, dims, known = model.weights.tolist(), len(model.weights), {}
        for texts in batches:
            scores = np.zeros(len(texts))
            for i, value in enumerate(texts):
                counts, n = token_counts(value or "")
                if len(known) > WORD_CACHE:
                    known.clear()
                for token in counts:
                    if token not in known:
                        known[token] = sum(weights[s] for s in token_slots(token, dims))
                scores[i] = sum(known[t] * c for t, c in counts.items()) / max(1, n)
            reached = 1 - _logistic(model.thresholds[None, :] - scores[:, None])
            reached = np.hstack([np.ones((len(scores), 1)), reached])
            steps = np.diff(model.grades, prepend=0.0) if len(model.grades) else np.zeros(1)
            at = np.searchsorted(model.grades, wanted_grade)
            tail = reached[:, at] if at < reached.shape[1] else np.zeros(len(scores))
            yield pd.DataFrame({"expected_grade": reached @ steps, "tail_probability": tail})

    return score(F.col(text))


def quality_model(
    spark: SparkSession, data_dir: str, max_labelled: int = 6_000
) -> QualityModel:
    """The model learned from at most ``max_labelled`` rated documents."""
    ratings = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .where(F.col("quality").isNotNull())
        .select("doc_id", "quality")
    )
    sample = bounded_sample(ratings, ["doc_id", "quality"], max_labelled)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fit_quality(documents.join(F.broadcast(sample), "doc_id"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, wanted_grade: float = 1.0, min_probability: float = 0.4
) -> DataFrame:
    """The documents likely enough to reach ``wanted_grade``, with their columns unchanged."""
    tail = quality_scores(model, wanted_grade)["tail_probability"]
    return docs.where(tail >= min_probability)


def good_documents(
    spark: SparkSession, data_dir: str, wanted_grade: float = 1.0, min_probability: float = 0.4
) -> DataFrame:
    """Documents selected for quality, each with its expected grade and tail probability."""
    model = quality_model(spark, data_dir)
    scored = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", quality_scores(model, wanted_grade).alias("score")
    )
    return scored.select("doc_id", "score.*").where(F.col("tail_probability") >= min_probability)
