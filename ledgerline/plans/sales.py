"""Online sales: regional comparison, monthly trend, key metrics and validation.

Exact repeated rows count once. Revenue sums stay decimal. The regional share divides
by the grand total taken as a scalar subquery over the per-region result, so no row
is paired with any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_sales_csv, read_table

SALES_COLUMNS = [
    "transaction_id", "date", "product_category", "product_name", "units_sold",
    "unit_price", "total_revenue", "region", "payment_method",
]


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "online_sales").select(SALES_COLUMNS).distinct()


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("units_sold").cast("long")).alias("units"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"),
    ]


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, units, revenue and share of total revenue per region."""
    return compare_regions(distinct_sales(spark, data_dir))


def extract_by_region(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The comparison of regions, read from the shop's CSV export."""
    return compare_regions(read_sales_csv(spark, csv_dir).distinct())


def compare_regions(sales: DataFrame) -> DataFrame:
    """Transactions, units, revenue and revenue share per region of distinct ``sales``."""
    per_region = sales.groupBy("region").agg(*_measures())
    total = per_region.select(F.sum("revenue").cast("double")).scalar()
    return per_region.select(
        "region", "transactions", "units", "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.when(total != 0, total)).alias("revenue_share"),
    )


def sales_trend(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Transactions, units and revenue per calendar month and group."""
    sales = distinct_sales(spark, data_dir)
    return sales.groupBy(F.trunc("date", "month").alias("month"), *by).agg(*_measures())


def sales_metrics(spark: SparkSession, data_dir: str, by: str = "product_category") -> DataFrame:
    """Transactions, units, revenue and mean transaction value per ``by`` value.

    ``by`` is ``product_category``, ``product_name`` or ``payment_method``.
    """
    sales = distinct_sales(spark, data_dir)
    priced = F.count("total_revenue")
    return sales.groupBy(by).agg(
        *_measures(),
        F.try_divide(F.sum("total_revenue").cast("double"), F.when(priced > 0, priced)).alias(
            "avg_transaction_value"
        ),
    )


def sales_revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows whose total revenue is missing or differs from units times price."""
    sales = distinct_sales(spark, data_dir)
    expected = (F.col("units_sold").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(22,2)")
    bad = F.col("total_revenue").isNull() | (
        F.col("units_sold").isNotNull() & F.col("unit_price").isNotNull()
        & (F.col("total_revenue") != expected)
    )
    return sales.where(bad).select(
        "transaction_id", "units_sold", "unit_price", "total_revenue",
        expected.alias("expected_revenue"),
    )
