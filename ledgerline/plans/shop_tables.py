"""The shop's database: catalog tables for products, orders, order lines and the mart.

Setting up creates the four tables anew and inserts the accepted rows of the raw tables. Orders and
lines are bucketed by order, so reports over all orders join them without moving a line.
The folders of an earlier setup stay on disk; delete them when no reader needs them.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.contracts import create_catalog_table, with_defaults
from ledgerline.plans import retail
from ledgerline.plans.nightly import load_shop
from ledgerline.plans.retail import RetailTables
from ledgerline.session import fresh_dir

DEFAULT_NOW = dt.datetime(2025, 1, 4)
BUCKET_LINES = 4_000_000  # order lines of a bucket, about 100 MB
CONTRACTS = {
    "products": retail.PRODUCTS_CONTRACT,
    "orders": retail.ORDERS_CONTRACT,
    "order_items": retail.ORDER_ITEMS_CONTRACT,
    "product_performance_daily": retail.MART_CONTRACT,
}
# What the first insert into products names; other columns take their defaults.
INSERTED_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "price", "cost", "current_inventory",
]


def create_shop_tables(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = DEFAULT_NOW,
    database: str = "shop",
    out_dir: str | None = None,
) -> DataFrame:
    """Create the shop's four tables anew, insert the first rows and return the products.

    Rejected rows go to quarantines beside the loads. The mart stays empty.
    """
    folder = f"{out_dir}/{uuid.uuid4().hex}" if out_dir else fresh_dir(spark, "shop_tables")
    loaded = load_shop(spark, data_dir, f"{folder}/loads")
    accepted = {"products": loaded.products, "orders": loaded.orders, "order_items": loaded.items}
    buckets = max(8, math.ceil(accepted["order_items"].count() / BUCKET_LINES))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/database'")
    for name, contract in CONTRACTS.items():
        by_order = "order_id" if "order_id" in contract.columns else None
        create_catalog_table(
            spark, contract, f"{database}.{name}", f"{folder}/tables/{name}", buckets, by_order
        )
    products = accepted["products"].select(INSERTED_PRODUCT_COLUMNS)
    accepted["products"] = with_defaults(products, CONTRACTS["products"], now)
    for name, rows in accepted.items():
        rows = rows.select(CONTRACTS[name].columns)
        if "order_id" in rows.columns:
            rows = rows.repartition(buckets, "order_id")  # so each task writes one bucket
        rows.write.insertInto(f"{database}.{name}")
    return spark.table(f"{database}.products")


def shop_tables(spark: SparkSession, database: str = "shop") -> RetailTables:
    """The stored tables, for the reports of :mod:`ledgerline.plans.retail`."""
    return RetailTables(*(spark.table(f"{database}.{name}") for name in list(CONTRACTS)[:3]))
