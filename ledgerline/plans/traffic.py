"""Daily traffic: orders and distinct customers per day, kept as sketches.

A HyperLogLog sketch of a day's customers has a fixed size and can be merged, so a night adds
the orders that arrived to the days they were placed on without reading those days again. The
same sketches give the customers of any longer period, which counts per day can't.

The standard error is about 0.8 % (sketches of 2 ** 14 registers). Days with few customers are
counted almost exactly, as a sketch lists its first members one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.retail import DEFAULT_AS_OF, accepted_retail, validate_orders
from ledgerline.session import fresh_dir
from ledgerline.sources.runs import current_runs, publish_run, published_runs, read_run, write_run
from ledgerline.sources.sinks import ACCEPTED
from ledgerline.sources.tables import read_table

REGISTERS_LOG2 = 14
TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("order_day", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("customers", T.BinaryType()),
    ]
)


def traffic_by_day(orders: DataFrame) -> DataFrame:
    """Number of accepted orders and a sketch of their customers per day."""
    return orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("customer_id", F.lit(REGISTERS_LOG2)).alias("customers"),
    )


def merged(traffic: DataFrame, *by: str | Column) -> DataFrame:
    """The traffic of several days, or of several parts of a day, as one row for each ``by``."""
    return traffic.groupBy(*by).agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("customers").alias("customers")
    )


def estimated(traffic: DataFrame) -> DataFrame:
    """Traffic with the estimated number of customers in place of the sketch."""
    return traffic.withColumn("approx_customers", F.hll_sketch_estimate("customers")).drop("customers")


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and estimated distinct customers per order day, for a traffic dashboard."""
    return estimated(traffic_by_day(validate_orders(read_table(spark, data_dir, "shop_orders")).accepted))


def add_arrivals(spark: SparkSession, orders: DataFrame, traffic_path: str, label: str) -> None:
    """Add accepted ``orders`` that the stored traffic doesn't contain yet.

    ``label`` names the delivery; one that was added before is skipped, so a rerun is safe.
    """
    if label not in {run.label for run in published_runs(spark, traffic_path)}:
        rows = traffic_by_day(orders).withColumn("outcome", F.lit(ACCEPTED))
        publish_run(spark, traffic_path, write_run(spark, rows, traffic_path, []), label=label)


def read_traffic(spark: SparkSession, traffic_path: str) -> DataFrame:
    """The stored traffic, one row per day."""
    runs = current_runs(spark, traffic_path)
    return merged(read_run(spark, traffic_path, TRAFFIC_SCHEMA, *runs), "order_day")


def monthly_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    traffic_path: str | None = None,
) -> DataFrame:
    """Orders and estimated distinct customers per month, from the stored daily sketches.

    Give the same ``traffic_path`` every night: the orders ingested on the day before ``as_of``
    are added to it. A path without traffic first gets everything ingested before that day.
    An order counts as it stood on the night it arrived; after a correction of old orders,
    start a new path.
    """
    path = traffic_path or fresh_dir(spark, "daily_traffic")
    night = as_of - dt.timedelta(days=1)
    if not published_runs(spark, path):
        known = accepted_retail(spark, data_dir, ingested_before=night).orders
        add_arrivals(spark, known, path, f"before {night}")
    arrived = accepted_retail(spark, data_dir, ingested_from=night, ingested_before=as_of).orders
    arrived = arrived.where(F.col("ingested_at") >= F.lit(night).cast("timestamp_ntz"))
    add_arrivals(spark, arrived, path, str(night))
    month = F.trunc("order_day", "month").alias("month")
    return estimated(merged(read_traffic(spark, path), month))
