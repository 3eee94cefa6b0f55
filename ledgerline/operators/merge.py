"""Keyed merges of DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``batch``, plus every batch row.

    New keys are inserted, existing keys take the batch's values, and nothing is
    deleted. Both sides are joined on the key, so the merge shuffles once per side and
    adaptive execution splits a key that holds many target rows.
    """
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))
