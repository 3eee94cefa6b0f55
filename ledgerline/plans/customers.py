"""What customers do over time and buy together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.retail import accepted_retail, validate_orders
from ledgerline.sources.tables import read_table


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, the share of its customers that buys in each later month.

    Orders are first counted per customer and month, so a guest account with a large share
    of the orders is a handful of rows afterwards.
    """
    orders = validate_orders(read_table(spark, data_dir, "shop_orders")).accepted
    monthly = (
        orders.where(F.col("status") == "completed")
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers")))
    return cohorts.withColumn("cohort_size", size.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders",
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same completed orders, and how much more often than chance.

    Pairs come from a join of the orders' products with themselves on the order, the widest key
    there is, and are counted before they are shuffled.
    """
    r = accepted_retail(spark, data_dir)
    # lines meet the orders once: completed orders are accepted ones
    completed = replace(r, orders=r.orders.where(F.col("status") == "completed"))
    held = completed.accepted_items().select("order_id", "product_id").distinct()
    pairs = (
        held.withColumnRenamed("product_id", "product_a")
        .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    sold = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = held.agg(F.count_distinct("order_id").alias("n_orders"))  # one row
    for side in ("a", "b"):
        names = {"product_id": f"product_{side}", "orders": f"orders_{side}"}
        pairs = pairs.join(sold.withColumnsRenamed(names), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.join(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * F.col("n_orders") / chance).alias("lift"),
    )
