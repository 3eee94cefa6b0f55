"""Table contracts: declared schema, required columns, limits, checks, key and defaults.

Parquet tables do not enforce NOT NULL, CHECK or PRIMARY KEY, so a contract states them
and the operators here enforce them with DataFrame expressions: creating an empty typed
table, inserting literal rows with defaults, and appending a query result after
validating it (including its key against rows already stored).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.quality import (
    ForeignKey,
    Validation,
    broken_rules,
    max_length_rules,
    not_null_rules,
    quote,
    validate,
)
from ledgerline.sources.sinks import read_if_exists, write_table

NOW = object()  # default marker: the insert time


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A nullable schema from (name, type) pairs; required columns live in the contract."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableContract:
    """What a table promises. ``checks`` pair a rule name with a SQL condition that is
    true when the row is valid; a NULL result passes, as in SQL CHECK."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    checks: tuple[tuple[str, str], ...] = ()
    key: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def rules(self) -> list[tuple[str, str]]:
        """(rule name, SQL condition true when the row breaks the rule), row-level rules."""
        return (
            not_null_rules(self.required)
            + [(name, f"NOT ({valid})") for name, valid in self.checks]
            + max_length_rules(dict(self.max_lengths))
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.schema)


def create_table(spark: SparkSession, contract: TableContract, path: str, replace: bool = False) -> DataFrame:
    """Create (or with ``replace`` reset) an empty table with the contract's schema."""
    if not replace and read_if_exists(spark, path) is not None:
        raise FileExistsError(f"table {contract.name} already exists at {path}")
    write_table(contract.empty(spark), path)
    return spark.read.schema(contract.schema).parquet(path)


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns by name, in its order, cast to its types."""
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields]
    )


def not_null_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows with a NULL required column, one row per broken rule (``rule`` column)."""
    return df.select("*", F.explode(broken_rules(not_null_rules(contract.required))).alias("rule"))


def check_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that break a value check, one row per broken check; NULL results pass."""
    rules = [(name, f"NOT ({valid})") for name, valid in contract.checks]
    return df.select("*", F.explode(broken_rules(rules)).alias("rule"))


def conform_types(df: DataFrame, contract: TableContract) -> DataFrame:
    """Cast to the declared types and list the columns whose values do not fit.

    Decimals are rounded half up to the declared scale; a value whose rounded form has
    too many integer digits, a value that does not cast at all, and text over its
    length limit are named in ``violations`` (``<column>_type`` / ``<column>_length``).
    Nothing is dropped; the offending value is NULL in the cast column.
    """
    out, problems = [], []
    for f in contract.schema.fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            rounded = F.round(src.try_cast("decimal(38,18)"), f.dataType.scale)
            cast = rounded.try_cast(f.dataType)
        else:
            cast = src.try_cast(f.dataType)
        out.append(cast.alias(f.name))
        problems.append((f"{f.name}_type", src.isNotNull() & cast.isNull()))
    problems += max_length_rules(dict(contract.max_lengths))
    return df.select(*out, broken_rules(problems).alias("violations"))


def with_defaults(df: DataFrame, contract: TableContract, now: dt.datetime) -> DataFrame:
    """Add absent contract columns, filled with their default (or NULL)."""
    cols = []
    for f in contract.schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = contract.defaults.get(f.name)
            value = F.lit(now) if default is NOW else F.lit(default)
            cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(cols)


def insert_select(
    spark: SparkSession,
    df: DataFrame,
    contract: TableContract,
    path: str,
    on_violation: str = "raise",
    foreign_keys: Sequence[ForeignKey] = (),
) -> Validation:
    """Validate ``df`` against the contract and append the accepted rows to ``path``.

    Columns are matched by name. The key must be unique within the batch and absent
    from the rows already stored. With ``on_violation="raise"`` (the default) a single
    bad row stops the insert before anything is written; with ``"quarantine"`` bad rows
    are appended to ``<path>_quarantine`` with the rules they break.
    """
    if on_violation not in ("raise", "quarantine"):
        raise ValueError("on_violation must be 'raise' or 'quarantine'")
    rows = conform_types(df.select(contract.columns), contract)
    rules = [*contract.rules(), ("type", "exists(violations, v -> endswith(v, '_type'))")]
    existing = read_if_exists(spark, path, contract.schema)
    if contract.key and existing is not None:
        stored = existing.select(*contract.key).distinct().withColumn("_stored", F.lit(True))
        rows = rows.join(stored, list(contract.key), "left")
        rules.append((f"{'_'.join(contract.key)}_exists", "_stored IS NOT NULL"))
    # without a key, equal rows are rows of their own
    v = validate(
        rows, rules, key=contract.key, foreign_keys=foreign_keys, dedupe=bool(contract.key)
    )
    v = Validation(v.accepted.select(contract.columns), v.rejected.select(*contract.columns, "rules"))
    if on_violation == "raise":
        bad = v.rejected.limit(1).collect()
        if bad:
            raise ValueError(f"insert into {contract.name} rejected a row: {bad[0].asDict()}")
        v.accepted.write.mode("append").parquet(path)
    else:
        v.rejected.write.mode("append").parquet(f"{path}_quarantine")
        v.accepted.write.mode("append").parquet(path)
    return v


def insert_rows(
    spark: SparkSession,
    rows: Iterable[Mapping[str, Any]],
    contract: TableContract,
    path: str,
    now: dt.datetime | None = None,
    on_violation: str = "raise",
) -> Validation:
    """Append literal rows; omitted columns take their defaults (``NOW`` is ``now``)."""
    rows = list(rows)
    names = sorted({k for r in rows for k in r})
    present = T.StructType([contract.schema[n] for n in names])
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], present)
    stamp = now or dt.datetime.now().replace(microsecond=0)
    return insert_select(spark, with_defaults(df, contract, stamp), contract, path, on_violation)


def _default_sql(value: Any) -> str:
    """A default as SQL text; ``NOW`` is the time of the insert."""
    if value is NOW:
        return "localtimestamp()"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def create_catalog_table(
    spark: SparkSession,
    contract: TableContract,
    name: str,
    location: str,
    buckets: int = 0,
    bucket_by: str | None = None,
) -> None:
    """Register an empty table ``name`` at the new folder ``location``, replacing its entry.

    SQL inserts that leave out a column store the contract's default. With ``bucket_by``,
    rows are kept in ``buckets`` files by that column, so joins and aggregations on it need no shuffle.
    Only the entry of an external table is replaced, never its files.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its files")
    columns = ", ".join(
        f"{quote(f.name)} {f.dataType.simpleString()}"
        + (f" DEFAULT {_default_sql(contract.defaults[f.name])}" if f.name in contract.defaults else "")
        for f in contract.schema.fields
    )
    clustered = f"CLUSTERED BY ({quote(bucket_by)}) INTO {buckets} BUCKETS" if bucket_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {clustered} LOCATION '{location}'")
