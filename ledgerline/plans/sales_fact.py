"""The sales fact table: every accepted order line, stored by the day of its order.

Each night adds the lines of the orders that arrived since the night before. Orders can be
late, so the lines go to the days their orders were placed on; folders of other days aren't
touched. Reports over recent days then read those days' folders only
(``fact_path`` in :mod:`ledgerline.plans.retail`), without validating raw rows again.

A night's lines are published as one run (:mod:`ledgerline.sources.runs`) that carries the
time up to which orders are included. A stopped night leaves the table as it was, the next one
starts where the last one ended, and a repeated one adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.flags import cents, from_cents
from ledgerline.operators.skew import dealt_anew
from ledgerline.plans.retail import DEFAULT_AS_OF, SALES_FACT_SCHEMA, accepted_retail, lines_of
from ledgerline.session import fresh_dir
from ledgerline.sources.runs import compact_runs, publish_run, published_runs, read_run, read_runs, write_run
from ledgerline.sources.sinks import ACCEPTED

COMPACT_AFTER = 30  # nights whose small files are then merged


def arrived_lines(
    spark: SparkSession, data_dir: str, start: dt.date | None, end: dt.date
) -> DataFrame:
    """Accepted lines of the orders ingested from ``start`` until before midnight of ``end``."""
    r = accepted_retail(spark, data_dir, ingested_from=start, ingested_before=end)
    lines = lines_of(r, r.orders, ["customer_id", "order_date", "status"])
    known = lines.join(dealt_anew(r.products.select("product_id")), "product_id", "left_semi")
    return known.withColumn("order_day", F.to_date("order_date")).select(SALES_FACT_SCHEMA.names)


def add_lines(
    spark: SparkSession, data_dir: str, fact_path: str, start: dt.date | None, end: dt.date
) -> str:
    """Add the lines of one span of arrivals and return the run that holds them."""
    lines = arrived_lines(spark, data_dir, start, end).withColumn("outcome", F.lit(ACCEPTED))
    rows = lines.repartitionByRange("order_day", "order_item_id")
    run = write_run(spark, rows, fact_path, ["order_day"])
    publish_run(spark, fact_path, run, label=end.isoformat())
    return run


def update_sales_fact(spark: SparkSession, data_dir: str, as_of: dt.date, fact_path: str) -> str:
    """Bring the table up to midnight of ``as_of``; return the run that did, now or earlier.

    An empty table first gets the lines of all orders ingested before ``as_of - 1``.
    """
    ends = {r.label: r.run for r in published_runs(spark, fact_path) if r.label}
    if as_of.isoformat() in ends:
        return ends[as_of.isoformat()]
    if ends and max(ends) > as_of.isoformat():
        raise ValueError(f"the sales fact table already holds orders up to {max(ends)}")
    if not ends:
        start = as_of - dt.timedelta(days=1)
        add_lines(spark, data_dir, fact_path, None, start)
    else:
        start = dt.date.fromisoformat(max(ends))
    run = add_lines(spark, data_dir, fact_path, start, as_of)
    compact_runs(
        spark, fact_path, SALES_FACT_SCHEMA, partition_by=["order_day"], at_least=COMPACT_AFTER
    )
    return run


def nightly_sales_fact(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    fact_path: str | None = None,
) -> DataFrame:
    """Add newly arrived orders to the sales fact table; return what each day gained.

    Give the same ``fact_path`` every night.
    """
    path = fact_path or fresh_dir(spark, "sales_fact")
    run = update_sales_fact(spark, data_dir, as_of, path)
    revenue = F.sum(F.col("quantity").cast("long") * cents("price"))
    gained = read_run(spark, path, SALES_FACT_SCHEMA, run).groupBy("order_day").agg(
        F.count_distinct("order_id").alias("new_orders"),
        F.count("*").alias("new_lines"),
        from_cents(revenue, 22).alias("new_revenue"),
    )
    stored = read_runs(spark, path, SALES_FACT_SCHEMA, until=run).groupBy("order_day").agg(
        F.count("*").alias("stored_lines")
    )
    return gained.join(stored, "order_day")
