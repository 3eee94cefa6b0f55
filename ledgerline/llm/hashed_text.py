"""Hashed word features shared by the linear text classifiers.

A document is a sparse vector: every feature of its words is hashed to one of ``dims``
slots and summed. ``SparseRows`` holds a bounded training sample of such vectors on the
driver, where the classifiers fit their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_CACHE = 200_000  # words whose features or weights one Python worker remembers


def slot(feature: str, dims: int) -> int:
    """The slot of a feature; the same in every process and run."""
    return crc32(feature.encode("utf-8", "surrogatepass")) % dims


@dataclass
class SparseRows:
    """Rows of (slot, value) pairs, stored one after another."""

    slots: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    n: int

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> SparseRows:
        """From a struct column (slots, values); every row holds at least one pair."""
        rows = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
        slots, values = rows.field("slots"), rows.field("values")
        offsets = slots.offsets.to_numpy()
        return cls(
            slots.flatten().to_numpy(), values.flatten().to_numpy(),
            offsets[:-1].astype(np.int64) - offsets[0], len(slots),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        if not self.n:
            return np.zeros(0)
        return np.add.reduceat(weights[self.slots] * self.values, self.starts)

    def transposed_dot(self, per_row: np.ndarray, dims: int) -> np.ndarray:
        if not self.n:
            return np.zeros(dims)
        sizes = np.diff(np.append(self.starts, len(self.slots)))
        spread = np.repeat(per_row, sizes) * self.values
        return np.bincount(self.slots, weights=spread, minlength=dims)


def bounded_sample(labelled: DataFrame, order_by: list[str], max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled rows, chosen by a hash so that reruns agree."""
    return labelled.orderBy(F.xxhash64(*order_by), *order_by).limit(max_rows)


def sparse_column(
    text: str, vector: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> F.Column:
    """A struct column (slots, values) holding ``vector`` of each text (null: empty).

    A text without features gets one pair of value zero, so no row is ever empty.
    """
    nothing = (np.zeros(1, np.int32), np.zeros(1, np.float32))

    @F.pandas_udf("slots array<int>, values array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            pairs = [vector(t or "") for t in texts]
            pairs = [p if len(p[0]) else nothing for p in pairs]
            yield pd.DataFrame({"slots": [p[0] for p in pairs], "values": [p[1] for p in pairs]})

    return encode(F.col(text))


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    steps: int,
    memory: int = 8,
) -> np.ndarray:
    """Limited-memory BFGS with a halving line search; ``loss`` returns value and gradient."""
    x, (value, gradient) = start, loss(start)
    moves: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        direction, scales = gradient.copy(), []
        for s, y, rho in reversed(moves):
            scales.append(rho * (s @ direction))
            direction -= scales[-1] * y
        if moves:
            s, y, _ = moves[-1]
            direction *= (s @ y) / (y @ y)
        else:
            direction /= max(1.0, float(np.linalg.norm(gradient)))
        for (s, y, rho), scale in zip(moves, reversed(scales)):
            direction += (scale - rho * (y @ direction)) * s
        slope, step = float(gradient @ direction), 1.0
        if slope <= 1e-10:
            break
        while True:
            candidate = x - step * direction
            new_value, new_gradient = loss(candidate)
            if new_value <= value - 1e-4 * step * slope or step < 1e-6:
                break
            step /= 2
        s, y = candidate - x, new_gradient - gradient
        if s @ y > 1e-12:
            moves = [*moves, (s, y, 1.0 / float(s @ y))][-memory:]
        done = abs(value - new_value) <= 1e-7 * max(1.0, abs(value))
        x, value, gradient = candidate, new_value, new_gradient
        if done:
            break
    return x
