"""The nightly retail run over stored tables, and the repair of the stored mart.

A night loads the shop's tables, refreshes the stored mart with the last week and serves
the dashboard from it. The refresh sees only a week of orders, so orders that arrive later
and averages at its edge leave some product-days out of date; the repair finds those and
corrects them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import retail
from ledgerline.plans.retail import DEFAULT_AS_OF, MART_KEYS, MART_SCHEMA, RetailTables
from ledgerline.plans.stored_growth import update_growth
from ledgerline.session import fresh_dir
from ledgerline.sources.runs import publish_run, published_runs, read_run
from ledgerline.sources.sinks import publish_view, write_table

LOOKBACK_DAYS = 8
MEASURES = [name for name in MART_SCHEMA.names if name not in MART_KEYS]


def load_shop(spark: SparkSession, data_dir: str, out_dir: str) -> RetailTables:
    """Write the accepted products, orders and lines with their quarantines; return the tables."""
    products = retail.load_products(spark, data_dir, f"{out_dir}/products")
    orders = retail.load_shop_orders(spark, data_dir, f"{out_dir}/orders")
    items = retail.load_order_items(spark, data_dir, f"{out_dir}/order_items", orders, products)
    return RetailTables(products, orders, items)


def fill_stored_mart(spark: SparkSession, data_dir: str, as_of: dt.date, mart_path: str) -> None:
    """Give a mart without any run the history that was known a day before ``as_of``."""
    if not published_runs(spark, mart_path):
        before = retail.accepted_retail(spark, data_dir, ingested_before=as_of - dt.timedelta(days=1))
        run = retail.write_mart_run(spark, retail.mart_history_candidates(before), mart_path)
        publish_run(spark, mart_path, run, complete=True)


def refresh_stored_mart(spark: SparkSession, data_dir: str, as_of: dt.date, mart_path: str) -> None:
    """Upsert the week before ``as_of``; a mart without any run first gets its history.

    Orders are validated as they stood at midnight, so a version that arrives later can't
    reject an order before its time.
    """
    fill_stored_mart(spark, data_dir, as_of, mart_path)
    known = retail.accepted_retail(
        spark, data_dir, since=as_of - dt.timedelta(days=LOOKBACK_DAYS), ingested_before=as_of
    )
    retail.apply_refresh(spark, retail.refresh_candidates(known, as_of, LOOKBACK_DAYS), mart_path)


def nightly_retail_run(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the shop's tables, refresh the stored mart and return the dashboard over it.

    Everything is kept under ``out_dir``; give the same folder every night.
    """
    out = out_dir or fresh_dir(spark, "nightly_retail_run")
    tables = load_shop(spark, data_dir, out)
    refresh_stored_mart(spark, data_dir, as_of, f"{out}/mart")
    stored = retail.read_mart(spark, f"{out}/mart")
    return publish_view(retail.dashboard_frame(stored, tables.products), "product_dashboard")


def mart_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Product-days that only one side has or whose measures differ, with both sides' values."""

    def side(mart: DataFrame, name: str) -> DataFrame:
        return mart.select(*MART_KEYS, F.struct(*MEASURES).alias(name))

    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        side(old, "old").join(side(new, "new"), MART_KEYS, "full_outer")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *MART_KEYS, change.alias("change"),
            *[F.col(f"{s}.{m}").alias(f"{s}_{m}") for m in MEASURES for s in ("old", "new")],
        )
    )


def repair_stored_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Correct the stored mart from all orders that had arrived; return what was out of date.

    ``out_dir`` is the folder of the nightly runs. If it holds no mart yet, a nightly run
    for ``as_of`` fills it first.
    """
    out = out_dir or fresh_dir(spark, "nightly_retail_run")
    mart_path = f"{out}/mart"
    if not published_runs(spark, mart_path):
        refresh_stored_mart(spark, data_dir, as_of, mart_path)
    known = retail.accepted_retail(spark, data_dir, ingested_before=as_of)
    history = retail.mart_history_candidates(known)
    run = retail.write_mart_run(spark, history, mart_path)
    new = read_run(spark, mart_path, MART_SCHEMA, run).drop("run")
    report = f"{out}/repairs/{run}"
    write_table(mart_differences(retail.read_mart(spark, mart_path), new), report)
    publish_run(spark, mart_path, run, complete=True)
    return spark.read.parquet(report)


def nightly_growth(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored mart and return the growth of the product-days from the refresh on.

    ``out_dir`` is the folder of the nightly runs; growth is kept in it from night to night.
    """
    out = out_dir or fresh_dir(spark, "nightly_retail_run")
    fill_stored_mart(spark, data_dir, as_of, f"{out}/mart")
    update_growth(spark, f"{out}/mart", f"{out}/growth")
    refresh_stored_mart(spark, data_dir, as_of, f"{out}/mart")
    return update_growth(spark, f"{out}/mart", f"{out}/growth")
