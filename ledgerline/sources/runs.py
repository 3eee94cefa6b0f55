"""Tables kept as a series of published runs.

Every run writes its rows to a folder of its own and is then published by adding one row,
in one file, to the list of runs. Readers only see published runs, so a job that stops at
any point leaves the table as it was, and nothing is deleted or moved. The latest run that
holds a key decides its row; a complete run replaces all earlier ones. In a table without keys
every run only adds rows.

Reading a table of many runs has to bring the versions of each key together. Compaction
writes what the runs add up to as one complete run, which is read as it is.

One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.sinks import ACCEPTED, read_if_exists

PUBLISHED_SCHEMA = "run string, complete boolean, label string"


def published_runs(spark: SparkSession, path: str) -> list[Row]:
    """The published runs in order; one short row per run."""
    listed = read_if_exists(spark, f"{path}/published", PUBLISHED_SCHEMA)
    return [] if listed is None else sorted(listed.collect(), key=lambda r: r.run)


def write_run(spark: SparkSession, rows: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Write ``rows``, which have a column ``outcome``, as a new run that nobody sees yet."""
    run = f"{len(published_runs(spark, path)) + 1:08d}-{uuid.uuid4().hex}"
    rows.write.partitionBy("outcome", *partition_by).parquet(f"{path}/runs/run={run}")
    return run


def publish_run(
    spark: SparkSession, path: str, run: str, complete: bool = False, label: str | None = None
) -> None:
    """Make a written run part of the table; ``complete`` runs replace all before them."""
    row = spark.createDataFrame([(run, complete, label)], PUBLISHED_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_run(
    spark: SparkSession, path: str, schema: T.StructType, *runs: str, outcome: str = ACCEPTED
) -> DataFrame:
    """The rows of the given runs with the column ``run``."""
    stored = T.StructType([*schema.fields]).add("outcome", "string").add("run", "string")
    return (
        spark.read.schema(stored)
        .option("basePath", f"{path}/runs")
        .parquet(*[f"{path}/runs/run={run}" for run in runs])
        .where(F.col("outcome") == outcome)
        .select("run", *schema.names)
    )


def current_runs(spark: SparkSession, path: str, until: str | None = None) -> list[str]:
    """The published runs that make up the table now, or as run ``until`` left it."""
    runs = [r for r in published_runs(spark, path) if until is None or r.run <= until]
    first = max((i for i, r in enumerate(runs) if r.complete), default=0)
    return [r.run for r in runs[first:]]


def read_runs(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str] = (),
    until: str | None = None,
) -> DataFrame:
    """The table: for every key its row in the latest published run that has one.

    ``until`` names a run and gives the table as that run left it.
    """
    runs = current_runs(spark, path, until)
    if not runs:
        return spark.createDataFrame([], schema)
    rows = read_run(spark, path, schema, *runs)
    if len(runs) == 1 or not keys:
        return rows.drop("run")
    latest = F.max(F.struct("run", *[c for c in schema.names if c not in keys]))
    return (
        rows.groupBy(*keys).agg(latest.alias("latest"))
        .select(*[c if c in keys else F.col(f"latest.{c}") for c in schema.names])
    )


def compact_runs(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    at_least: int = 2,
) -> bool:
    """Publish the whole table as one complete run if it consists of ``at_least`` runs.

    Rows don't change. Until the new run is published, readers use the old ones, which
    stay on disk with their quarantines.
    """
    if len(current_runs(spark, path)) < at_least:
        return False
    rows = read_runs(spark, path, schema, keys).withColumn("outcome", F.lit(ACCEPTED))
    if partition_by:
        rows = rows.repartitionByRange(*partition_by, *(key for key in keys if key not in partition_by))
    publish_run(spark, path, write_run(spark, rows, path, partition_by), complete=True)
    return True
