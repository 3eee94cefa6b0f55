"""Per-entity time-series windows: rolling frames, lags and growth.

All windows are partitioned by an entity key and ordered by date, so Spark shuffles
once on the entity and sorts within it; frames measured in rows match a table that
holds one row per entity and date, and missing dates are never filled in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def by_entity(entity: Sequence[str] | str, order: str = "date") -> WindowSpec:
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` earlier rows."""
    return w.rowsBetween(1 - rows, 0)


def full_frame_mean(value: Column, w: WindowSpec, rows: int) -> Column:
    """Mean over the last ``rows`` rows, NULL unless all of them exist and are non-NULL."""
    frame = trailing(w, rows)
    return F.when(F.count(value).over(frame) == rows, F.avg(value).over(frame))


def relative_change(value: Column, earlier: Column) -> Column:
    """``value / earlier - 1`` as a double; NULL when ``earlier`` is missing or zero."""
    prev = earlier.cast("double")
    return F.try_divide(value.cast("double"), F.when(prev != 0, prev)) - F.lit(1.0)


def growth(value: Column, w: WindowSpec, offset: int) -> Column:
    """The change of ``value`` against the row ``offset`` rows earlier."""
    return relative_change(value, F.lag(value, offset).over(w))
