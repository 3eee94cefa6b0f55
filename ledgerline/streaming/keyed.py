"""Keyed, validated tables maintained from a stream of raw rows.

The work has two steps, each a stream of its own with a checkpoint:

1. ``received``: arriving rows are appended to a table, each file exactly once.
2. ``table``: that table is read as a stream. Spark's state store keeps the smallest and the
   largest row of every key. They differ exactly when the key has conflicting rows, however many
   there are. Each micro-batch passes on only the keys it touched, with what is known of them by
   then, and writes these as a new run of the table.

So a small late batch costs what its own keys cost; nothing received before is read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ledgerline.operators.contracts import TableContract
from ledgerline.operators.quality import broken_rules
from ledgerline.sources.runs import compact_runs, publish_run, read_runs, write_run
from ledgerline.sources.sinks import ACCEPTED

# Keeps state on executors' disks instead of in their memory.
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTING = "spark.sql.streaming.stateStore.providerClass"
COMPACT_AT = 50  # runs of a table after which a stream merges them into one


def run_available(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available in a stream now, then stop (restartable)."""
    before = spark.conf.get(STATE_SETTING)
    spark.conf.set(STATE_SETTING, STATE_PROVIDER)
    try:  # a query keeps the settings it starts with
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_SETTING, before)
    query.awaitTermination()


def keep_received(spark: SparkSession, source: DataFrame, out_dir: str) -> None:
    """Append the new rows of ``source`` to ``out_dir/received``."""
    writer = source.writeStream.format("parquet").option("path", f"{out_dir}/received")
    run_available(spark, writer, f"{out_dir}/_checkpoint/received")


def _stored_schema(contract: TableContract) -> T.StructType:
    return T.StructType([*contract.schema.fields]).add("accepted", "boolean")


def maintain_table(
    spark: SparkSession,
    rows: DataFrame,
    contract: TableContract,
    out_dir: str,
    finish: Callable[[DataFrame], DataFrame] = lambda accepted: accepted,
) -> None:
    """Keep ``out_dir/table`` equal to what ``contract`` accepts of the streamed ``rows``.

    ``finish`` is applied to the rows before they are stored. A key whose rows no longer pass
    is stored as not accepted, which hides its earlier row. A micro-batch that is repeated
    after a stop stores the same rows once more and changes nothing. Rows without a key are
    never accepted and take no state.
    """
    path, stored = f"{out_dir}/table", _stored_schema(contract)
    row = F.struct(*contract.columns)
    versions = (
        rows.where(" AND ".join(f"{name} IS NOT NULL" for name in contract.key))
        .groupBy(*contract.key)
        .agg(F.min(row).alias("low"), F.max(row).alias("high"))
    )

    def on_batch(changed: DataFrame, epoch: int) -> None:
        one_version = F.col("low").eqNullSafe(F.col("high")).alias("one_version")
        judged = changed.select("low.*", one_version).withColumn(
            "accepted", F.col("one_version") & (F.size(broken_rules(contract.rules())) == 0)
        )
        rows = finish(judged).select(*stored.names, F.lit(ACCEPTED).alias("outcome"))
        publish_run(spark, path, write_run(spark, rows, path, []))

    writer = versions.writeStream.outputMode("update").foreachBatch(on_batch)
    run_available(spark, writer, f"{out_dir}/_checkpoint/table")
    compact_runs(spark, path, stored, contract.key, at_least=COMPACT_AT)


def read_keyed_table(spark: SparkSession, out_dir: str, contract: TableContract) -> DataFrame:
    """The accepted rows of a table kept by :func:`maintain_table`."""
    rows = read_runs(spark, f"{out_dir}/table", _stored_schema(contract), contract.key)
    return rows.where("accepted").select(*contract.columns)
