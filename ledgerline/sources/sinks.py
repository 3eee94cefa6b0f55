"""Sinks: typed tables, quarantines, CSV extracts and views.

All writes go through Spark's file commit protocol. Full loads overwrite their target,
so a rerun or a restart after a stop leaves one copy of each row. Tables that are updated
in place are in ``ledgerline.sources.runs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Write ``df`` as Parquet, replacing what was there (idempotent on rerun)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise before any write when a key occurs more than once in ``df``."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} repeats key {dict(dup[0].asDict())}; nothing was written")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with one header row; quotes doubled so commas, quotes and newlines survive."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("dateFormat", "yyyy-MM-dd")
        # stands for an empty field while reading; quoted empty text then stays text
        .option("nullValue", "\u0000")
        .csv(path)
    )


ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_outcomes(spark: SparkSession, accepted: DataFrame, rejected: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted rows and the quarantine in one job, partitioned by ``outcome``.

    ``{out_dir}/outcome=accepted`` is the table with its declared types. In
    ``{out_dir}/outcome=quarantined``, the struct ``rejected`` holds each rejected row as it was
    with the names of the rules it breaks; values that don't fit the table's types stay whole
    there. Both sides come from one plan, so shared work (the key aggregation and its shuffle)
    runs once. The folder is overwritten, so a rerun or restart leaves one copy of each row.
    Returns the accepted table as read back.
    """
    kept_out = rejected.select(
        F.struct(*rejected.columns).alias("rejected"), F.lit(QUARANTINED).alias("outcome")
    )
    both = accepted.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
        kept_out, allowMissingColumns=True
    )
    both.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return read_outcome(spark, out_dir, ACCEPTED, accepted.schema)


def read_outcome(spark: SparkSession, out_dir: str, outcome: str, schema=None) -> DataFrame:
    """Read one side of a folder written by :func:`write_outcomes`."""
    df = read_if_exists(spark, f"{out_dir}/outcome={outcome}")
    if df is None:
        if schema is None:
            raise FileNotFoundError(f"{out_dir}/outcome={outcome}")
        return spark.createDataFrame([], schema)
    return df.drop("rejected") if outcome == ACCEPTED else df.select("rejected.*")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a named view for SQL users and return the DataFrame."""
    df.createOrReplaceTempView(name)
    return df
