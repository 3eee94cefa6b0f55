"""Data-quality reports across the validated loads and the stored mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.flags import from_cents
from ledgerline.operators.quality import key_violations
from ledgerline.plans import claims, retail
from ledgerline.plans.retail import MART_KEYS, MART_SCHEMA
from ledgerline.sources.runs import current_runs, read_run
from ledgerline.sources.tables import read_table


def load_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per source table and broken rule, over every validated load.

    Covers the product, order and order-line loads (order lines checked against the
    accepted orders and products) and the four claims cleaners. A row that breaks two
    rules counts once under each; keyed tables count distinct rows, as their loads do.
    The counts are partial aggregates, so a rule broken by most rows costs no more than
    any other.
    """
    products = read_table(spark, data_dir, "products")
    orders = read_table(spark, data_dir, "shop_orders")
    p = retail.validate_products(products)
    o = retail.validate_orders(orders)
    rejected = {
        "products": p.rejected,
        "shop_orders": o.rejected,
        "order_items": retail.validate_items(
            read_table(spark, data_dir, "order_items"), o.accepted, p.accepted
        ).rejected,
        "claims_raw": claims.validate_claims(claims.read_staging(spark, data_dir, "claims_raw")).rejected,
        "demographics_raw": claims.validate_demographics(
            claims.read_staging(spark, data_dir, "demographics_raw")
        ).rejected,
        "diagnoses_raw": claims.validate_diagnoses(
            claims.read_staging(spark, data_dir, "diagnoses_raw")
        ).rejected,
        "payments_raw": claims.validate_payments(
            claims.read_staging(spark, data_dir, "payments_raw")
        ).rejected,
    }
    parts = [
        df.select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule"))
        for name, df in rejected.items()
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("table_name", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Tables whose key spans several columns.
COMPOSITE_KEYS = {
    "price_bars": ("ticker", "date"),
    "race_results": ("series", "season", "round", "session", "driver"),
    "race_laps": ("series", "season", "round", "session", "driver", "lap_number"),
}


def composite_key_violations(
    spark: SparkSession, data_dir: str, mart_path: str | None = None
) -> DataFrame:
    """Repeated and incomplete keys of all tables with a composite key, the stored mart included.

    Without ``mart_path``, the mart that a rebuild would store is audited.
    """
    audits = [
        key_audit(read_table(spark, data_dir, name), name, key)
        for name, key in COMPOSITE_KEYS.items()
    ]
    if mart_path is None:
        mart = retail.mart_history(retail.accepted_retail(spark, data_dir)).withColumn("run", F.lit(""))
    else:
        mart = read_run(spark, mart_path, MART_SCHEMA, *current_runs(spark, mart_path))
    return reduce(DataFrame.unionByName, [*audits, mart_key_audit(mart)])


def mart_key_audit(rows: DataFrame) -> DataFrame:
    """Keys that a run of the mart holds twice or incomplete, before its runs are merged."""
    return key_audit(rows, retail.MART_CONTRACT.name, ("run", *MART_KEYS)).withColumn(
        "key_values", F.slice("key_values", 2, len(MART_KEYS))
    )


def mart_product_orphans(
    spark: SparkSession, data_dir: str, mart_path: str | None = None
) -> DataFrame:
    """Product-days with completed sales whose product is missing or rejected.

    Their revenue is what the mart lacks. With ``mart_path``, rows of the stored mart whose product
    has since gone from the accepted products are listed too, with their stored revenue.
    """
    r = retail.accepted_retail(spark, data_dir)
    sold = retail.product_day_totals(retail.completed_lines(r)).select(
        "product_id", "metric_date", from_cents("revenue_cents", 22).alias("gross_revenue"), "total_units"
    )
    if mart_path:
        stored = retail.read_mart(spark, mart_path).join(sold, MART_KEYS, "left_anti")
        sold = sold.unionByName(
            stored.select(*MART_KEYS, F.col("gross_revenue").cast("decimal(22,2)").alias("gross_revenue")),
            allowMissingColumns=True,
        )
    listed = read_table(spark, data_dir, "products").select("product_id").distinct()
    return (
        sold.join(r.products.select("product_id"), "product_id", "left_anti")
        .join(listed.withColumn("listed", F.lit(True)), "product_id", "left")
        .select(
            "product_id", "metric_date",
            F.when(F.col("listed"), "rejected").otherwise("unknown").alias("reason"),
            "gross_revenue", "total_units",
        )
    )


def key_audit(table: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    """Violations of one table's key, with the key's values as text."""
    return key_violations(table, *key).select(
        F.lit(name).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("key_values"),
        "row_count",
        "distinct_rows",
    )
