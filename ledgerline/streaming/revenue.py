"""Product-day revenue maintained from streams of orders and order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.retail import (
    ORDER_ITEMS_CONTRACT,
    RetailTables,
    daily_sales_frame,
    validate_items_rows,
    validate_orders,
)
from ledgerline.sources.runs import current_runs, publish_run, read_run, write_run
from ledgerline.sources.sinks import ACCEPTED, read_if_exists
from ledgerline.streaming.keyed import COMPACT_AT, run_available
from ledgerline.streaming.loads import ORDERS_SCHEMA, file_stream

ITEMS_SCHEMA = ORDER_ITEMS_CONTRACT.schema
SALES_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("gross_revenue", T.DecimalType(22, 2)),
        T.StructField("total_units", T.LongType()),
        T.StructField("returned_units", T.LongType()),
    ]
)
REPLACED = "replaced"  # outcome of the rows that name the days a run has computed anew


def _received(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    df = read_if_exists(spark, f"{out_dir}/received_{name}", schema)
    return spark.createDataFrame([], schema) if df is None else df


def _publish_days(
    spark: SparkSession, path: str, sales: DataFrame, days: DataFrame, complete: bool = False
) -> None:
    """Store ``sales`` as all there is of ``days``, in a few files however many days these are."""
    rows = sales.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
        days.withColumn("outcome", F.lit(REPLACED)), allowMissingColumns=True
    )
    publish_run(spark, path, write_run(spark, rows, path, []), complete)


def _latest_run_of_days(spark: SparkSession, path: str, runs: list[str]) -> DataFrame:
    days = read_run(spark, path, SALES_SCHEMA, *runs, outcome=REPLACED)
    return days.groupBy("metric_date").agg(F.max("run").alias("run"))


def read_revenue(spark: SparkSession, path: str) -> DataFrame:
    """The stored product-days: those of each day's latest run."""
    runs = current_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], SALES_SCHEMA)
    latest = F.broadcast(_latest_run_of_days(spark, path, runs))  # one short row per day
    rows = read_run(spark, path, SALES_SCHEMA, *runs)
    return rows.join(latest, ["metric_date", "run"]).select(SALES_SCHEMA.names)


def _refresh_days(spark: SparkSession, out_dir: str, order_ids: DataFrame, products: DataFrame) -> None:
    """Recompute every product-day of the days touched by ``order_ids`` and upsert them."""
    orders = _received(spark, out_dir, "orders", ORDERS_SCHEMA)
    day = F.to_date("order_date")
    touched = orders.join(order_ids, "order_id", "left_semi").select(day.alias("metric_date"))
    days: list[dt.date] = [r[0] for r in touched.where("metric_date IS NOT NULL").distinct().collect()]
    if not days:
        return
    in_scope = orders.where(day.isin(days)).select("order_id").distinct()
    scoped_orders = orders.join(in_scope, "order_id", "left_semi")
    items = _received(spark, out_dir, "items", ITEMS_SCHEMA)
    # only lines of in-scope orders matter, but every stored version of their line ids
    # must be validated together for the line key check to be exact
    line_ids = items.join(in_scope, "order_id", "left_semi").select("order_item_id")
    scoped_items = items.join(line_ids, "order_item_id", "left_semi")
    tables = RetailTables(
        products,
        validate_orders(scoped_orders).accepted,
        validate_items_rows(scoped_items).accepted,
    )
    daily = daily_sales_frame(tables).where(F.col("metric_date").isin(days))
    replaced = spark.createDataFrame([(d,) for d in days], "metric_date date")
    _publish_days(spark, f"{out_dir}/table", daily, replaced)


def stream_daily_product_revenue(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    products: DataFrame,
    out_dir: str,
    orders_glob: str = "*.parquet",
    items_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep product-day revenue equal to the batch report while orders and lines arrive.

    Each micro-batch of either stream appends its rows to the received tables
    and recomputes the dates of the orders it touches (a line waits for its order; a
    late or changed order re-opens its dates). Only the orders of those dates and their
    lines are validated again. ``products`` are the accepted products.
    """
    def on_orders(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/received_orders")
        _refresh_days(spark, out_dir, batch.select("order_id"), products)

    def on_items(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir}/received_items")
        # a line received earlier under another order changes that order's day as well
        versions = _received(spark, out_dir, "items", ITEMS_SCHEMA).join(
            batch.select("order_item_id"), "order_item_id", "left_semi"
        )
        _refresh_days(spark, out_dir, versions.select("order_id"), products)

    items = file_stream(spark, items_dir, ITEMS_SCHEMA, items_glob, max_files_per_trigger)
    orders = file_stream(spark, orders_dir, ORDERS_SCHEMA, orders_glob, max_files_per_trigger)
    run_available(spark, items.writeStream.foreachBatch(on_items), f"{out_dir}/_checkpoint_items")
    run_available(spark, orders.writeStream.foreachBatch(on_orders), f"{out_dir}/_checkpoint_orders")
    path = f"{out_dir}/table"
    runs = current_runs(spark, path)
    if len(runs) >= COMPACT_AT:
        days = _latest_run_of_days(spark, path, runs).select("metric_date")
        _publish_days(spark, path, read_revenue(spark, path), days, complete=True)
    return read_revenue(spark, path)
