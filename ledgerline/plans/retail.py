"""Retail: validated loads, audits, the product-by-day mart, dashboards and reports.

Raw order headers (``shop_orders``), order lines (``order_items``) and the product
catalog (``products``) are validated against their table contracts; everything
downstream reads only accepted rows. The mart holds one row per product and calendar
day with revenue, a seven-row rolling revenue average, the return rate and days of
stock. All money is summed in whole cents and rounded half up exactly, once, at the
mart boundary, so results do not depend on floating-point summation order.

Each public function whose signature is ``(spark, data_dir, ...)`` is a complete job
over the Parquet tables in ``data_dir``; the DataFrame-level functions beneath them
can be composed with ``DataFrame.transform`` on other inputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import round_half_up_ratio
from ledgerline.functions.flags import cents, from_cents, status_flag
from ledgerline.operators.contracts import NOW, TableContract, insert_select, struct
from ledgerline.operators.quality import (
    ForeignKey,
    Validation,
    broken_rules,
    column_violations,
    key_violations,
    orphans,
    validate,
)
from ledgerline.operators.skew import dealt_anew
from ledgerline.operators.windows import growth
from ledgerline.session import fresh_dir
from ledgerline.sources.runs import publish_run, published_runs, read_run, read_runs, write_run
from ledgerline.sources.sinks import (
    ACCEPTED,
    QUARANTINED,
    assert_unique,
    publish_view,
    write_outcomes,
    read_csv,
    read_if_exists,
    write_csv,
    write_table,
)
from ledgerline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 12, 1)
DEFAULT_REPLAY = (dt.date(2024, 11, 24), dt.date(2024, 11, 30))
DEFAULT_NOW = dt.datetime(2025, 1, 15, 0, 0, 0)

# Order statuses allowed by the orders contract (after trimming and lower-casing).
ORDER_STATUSES = ("completed", "returned", "canceled", "shipped")
# The status with surrounding white space removed, lower-cased (Spark SQL text).
STATUS_SQL = r"lower(regexp_replace(status, '^\\s+|\\s+$', ''))"

PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "price", "cost",
    "current_inventory", "supplier_id", "created_at", "updated_at",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "shipping_cost",
    "payment_method", "ingested_at",
]
ITEM_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "price", "returned",
    "return_reason",
]
MART_KEYS = ["metric_date", "product_id"]
MART_COLUMNS = [
    "metric_date", "product_id", "gross_revenue", "avg_7d_revenue", "return_rate",
    "inventory_days",
]
MART_SCHEMA = T.StructType(
    [
        T.StructField("metric_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("gross_revenue", T.DecimalType(12, 2)),
        T.StructField("avg_7d_revenue", T.DecimalType(12, 2)),
        T.StructField("return_rate", T.DecimalType(5, 4)),
        T.StructField("inventory_days", T.DecimalType(5, 1)),
    ]
)
# Largest values the mart's decimal columns can hold.
MART_LIMITS = {
    "gross_revenue": Decimal("9999999999.99"),
    "avg_7d_revenue": Decimal("9999999999.99"),
    "return_rate": Decimal("9.9999"),
    "inventory_days": Decimal("9999.9"),
}
MART_ROLLING_ROWS = 7
# The stored order lines, with their order's columns, in folders by the day of the order.
SALES_FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("returned", T.BooleanType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_day", T.DateType()),
    ]
)


PRODUCTS_CONTRACT = TableContract(
    name="products",
    schema=struct(
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("price", T.DecimalType(10, 2)),
        ("cost", T.DecimalType(10, 2)), ("current_inventory", T.IntegerType()),
        ("supplier_id", T.LongType()), ("created_at", T.TimestampNTZType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    required=("product_id", "product_name", "category", "price"),
    max_lengths={"product_name": 255, "category": 100},
    checks=(("price_positive", "price > 0"),),
    key=("product_id",),
    defaults={"current_inventory": 0, "created_at": NOW},
)
ORDERS_CONTRACT = TableContract(
    name="orders",
    schema=struct(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("order_date", T.TimestampNTZType()), ("status", T.StringType()),
        ("shipping_cost", T.DecimalType(10, 2)), ("payment_method", T.StringType()),
        ("ingested_at", T.TimestampNTZType()),
    ),
    required=("order_id", "customer_id", "order_date", "status"),
    max_lengths={"payment_method": 50},
    checks=(("status_allowed", f"{STATUS_SQL} IN {ORDER_STATUSES!r}"),),
    key=("order_id",),
    defaults={"shipping_cost": Decimal("0.00")},
)
ORDER_ITEMS_CONTRACT = TableContract(
    name="order_items",
    schema=struct(
        ("order_item_id", T.LongType()), ("order_id", T.LongType()),
        ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("price", T.DecimalType(10, 2)), ("returned", T.BooleanType()),
        ("return_reason", T.StringType()),
    ),
    required=("order_item_id", "order_id", "product_id", "quantity", "price"),
    max_lengths={"return_reason": 100},
    checks=(
        ("quantity_positive", "quantity > 0"),
        ("line_price_nonnegative", "price >= 0"),
    ),
    key=("order_item_id",),
    defaults={"returned": False},
)
MART_CONTRACT = TableContract(
    name="product_performance_daily",
    schema=MART_SCHEMA,
    required=("metric_date", "product_id", "gross_revenue"),
    key=("metric_date", "product_id"),
)


def normalized_status() -> Column:
    """Status with surrounding white space removed, lower-cased."""
    return F.expr(STATUS_SQL)


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day))


# --- validated loads ---------------------------------------------------------------


def validate_products(products: DataFrame) -> Validation:
    """Products contract: required name, category and a positive price; unique id."""
    c = PRODUCTS_CONTRACT
    return validate(products.select(c.columns), c.rules(), key=c.key)


def validate_orders(orders: DataFrame) -> Validation:
    """Orders contract: required keys, date and an allowed status; status is normalised.

    The key rule compares raw rows, so two spellings of one order's status conflict.
    """
    c = ORDERS_CONTRACT
    v = validate(orders.select(c.columns), c.rules(), key=c.key)
    return Validation(v.accepted.withColumn("status", normalized_status()), v.rejected)


def validate_items_rows(items: DataFrame) -> Validation:
    """Order-line rules and key, without the foreign keys."""
    c = ORDER_ITEMS_CONTRACT
    return validate(items.select(c.columns), c.rules(), key=c.key)


def validate_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> Validation:
    """Order-line contract, including keys to accepted orders and accepted products."""
    c = ORDER_ITEMS_CONTRACT
    fks = [
        ForeignKey(("order_id",), orders, "order_exists"),
        ForeignKey(("product_id",), products, "product_exists"),
    ]
    return validate(items.select(c.columns), c.rules(), key=c.key, foreign_keys=fks)


@dataclass
class RetailTables:
    """Accepted products and orders, and order lines that pass their own rules.

    ``items`` has passed every order-line rule except the two foreign keys. The order
    key is enforced by the inner join that brings lines to their orders
    (:func:`lines_of`); the product key after aggregating by product
    (:func:`known_products`), so the dimension joins product-level rows rather than
    lines, and a best-selling product never concentrates line rows in one join task.
    """

    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def accepted_items(self) -> DataFrame:
        """Order lines accepted by the full contract, foreign keys included."""
        return self.items.join(self.orders.select("order_id"), "order_id", "left_semi").join(
            self.products.select("product_id"), "product_id", "left_semi"
        ).select(ITEM_COLUMNS)


def lines_of(r: RetailTables, orders: DataFrame, cols: list[str]) -> DataFrame:
    """Lines of ``orders`` (a subset of the accepted orders) with the given order columns.

    The inner join on the order enforces the line's order key. The product key is not
    checked here: callers aggregate by product first and then apply
    :func:`known_products`, which gives the same rows because it filters on the
    grouping key.
    """
    return orders.select("order_id", *cols).join(r.items, "order_id")


def known_products(df: DataFrame, r: RetailTables) -> DataFrame:
    """Keep rows whose ``product_id`` is an accepted product (the line's product key).

    Applied to product-level aggregates; the product side is a dimension that adaptive
    execution broadcasts when its measured size allows.
    """
    return df.join(r.products.select("product_id"), "product_id", "left_semi")


def accepted_retail(
    spark: SparkSession,
    data_dir: str,
    since: dt.date | None = None,
    ingested_before: dt.date | None = None,
    ingested_from: dt.date | None = None,
) -> RetailTables:
    """Lazily validate the raw retail tables and return their accepted rows.

    With ``since``, only orders placed from midnight of that day are validated, and only
    their lines. Validation is decided per key, so the scope is exact: every stored
    version of an in-scope order id (or order-line id) is validated together, wherever
    its other versions are dated. The date bound reaches the Parquet scan, and the
    largest table is aggregated only for the lines in scope.

    With ``ingested_before``, the tables are validated as they stood at midnight of that
    day: order rows ingested later are not there yet (lines follow their orders). With
    ``ingested_from``, only orders ingested from midnight of that day are validated, in the same
    way as with ``since``.
    """
    products = validate_products(read_table(spark, data_dir, "products")).accepted
    raw_orders = read_table(spark, data_dir, "shop_orders")
    raw_items = read_table(spark, data_dir, "order_items")
    if ingested_before is not None:
        raw_orders = raw_orders.where(F.col("ingested_at") < _midnight(ingested_before))
    in_scope = [
        F.col(name) >= _midnight(day)
        for name, day in (("order_date", since), ("ingested_at", ingested_from))
        if day is not None
    ]
    if in_scope:
        ids = raw_orders.where(reduce(Column.__and__, in_scope)).select("order_id")
        raw_orders = raw_orders.join(ids, "order_id", "left_semi")
    orders = validate_orders(raw_orders).accepted
    if in_scope:
        line_ids = raw_items.join(orders.select("order_id"), "order_id", "left_semi").select(
            "order_item_id"
        )
        raw_items = raw_items.join(line_ids, "order_item_id", "left_semi")
    items = validate_items_rows(raw_items).accepted
    return RetailTables(products, orders, items)


def write_validation(spark: SparkSession, v: Validation, out_dir: str) -> DataFrame:
    """Write the accepted table and its quarantine under ``out_dir`` in one job.

    See :func:`ledgerline.sources.sinks.write_outcomes`; returns the accepted table.
    """
    return write_outcomes(spark, v.accepted, v.rejected, out_dir)


def load_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw catalog and write the typed products table plus its quarantine."""
    out = out_dir or fresh_dir(spark, "load_products")
    return write_validation(spark, validate_products(read_table(spark, data_dir, "products")), out)


def append_new_products(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, out_dir: str | None = None
) -> DataFrame:
    """Append the catalog updates' new products to the stored table; others stay as they are.

    The table is first filled from the accepted catalog unless ``out_dir`` already holds it.
    """
    path = f"{out_dir or fresh_dir(spark, 'append_new_products')}/products"
    schema = PRODUCTS_CONTRACT.schema
    if read_if_exists(spark, path, schema) is None:
        accepted = validate_products(read_table(spark, data_dir, "products")).accepted
        write_table(accepted.select(PRODUCTS_CONTRACT.columns), path)
    stored = spark.read.schema(schema).parquet(path)
    batch = (
        read_table(spark, data_dir, "product_updates")
        .drop("changed_at")
        .join(dealt_anew(stored.select("product_id")), "product_id", "left_anti")
        .withColumn("created_at", F.lit(now).cast("timestamp_ntz"))
        .withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    )
    insert_select(spark, batch, PRODUCTS_CONTRACT, path, on_violation="quarantine")
    return spark.read.schema(schema).parquet(path)


def load_shop_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw order headers, normalise status and write accepted orders."""
    out = out_dir or fresh_dir(spark, "load_shop_orders")
    return write_validation(spark, validate_orders(read_table(spark, data_dir, "shop_orders")), out)


def load_order_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    orders: DataFrame | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Validate raw order lines, including their order and product keys, and write them.

    ``orders`` and ``products`` are the accepted ones if they are already loaded; otherwise the raw
    tables are validated for their keys.
    """
    out = out_dir or fresh_dir(spark, "load_order_items")
    if products is None:
        products = validate_products(read_table(spark, data_dir, "products")).accepted
    if orders is None:
        orders = validate_orders(read_table(spark, data_dir, "shop_orders")).accepted
    v = validate_items(read_table(spark, data_dir, "order_items"), orders, products)
    return write_validation(spark, v, out)


# --- audits over the raw tables ----------------------------------------------------

REQUIRED_COLUMNS = {
    "products": ["product_id", "product_name", "category", "price"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "price"],
}
ROW_KEYS = {"products": "product_id", "shop_orders": "order_id", "order_items": "order_item_id"}


def retail_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every required retail column that is NULL, per table and row key."""
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        rules = [(c, f"{c} IS NULL") for c in required]
        parts.append(column_violations(df, table, ROW_KEYS[table], rules, "column_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail rows that break a value rule (a NULL tested value passes)."""
    checks = {
        "shop_orders": [("status_allowed", f"NOT ({STATUS_SQL} IN {ORDER_STATUSES!r})")],
        "order_items": [
            ("quantity_positive", "quantity <= 0"),
            ("line_price_nonnegative", "price < 0"),
        ],
        "products": [("product_price_positive", "price <= 0")],
    }
    parts = [
        column_violations(read_table(spark, data_dir, t), t, ROW_KEYS[t], rules, "rule")
        for t, rules in checks.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_item_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_item_id values that repeat (or are NULL), with raw and distinct row counts."""
    return key_violations(read_table(spark, data_dir, "order_items").select(ITEM_COLUMNS), "order_item_id")


def order_item_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines whose order or product is absent from the raw parent tables."""
    lines = read_table(spark, data_dir, "order_items").select(ITEM_COLUMNS).dropDuplicates()
    keep = ["order_item_id", "order_id", "product_id"]
    orders = read_table(spark, data_dir, "shop_orders")
    products = read_table(spark, data_dir, "products")
    return orphans(lines, "order_id", orders, "order", keep).unionByName(
        orphans(lines, "product_id", products, "product", keep)
    )


# --- incremental read, daily sales and the mart --------------------------------------


def recent_orders(
    orders: DataFrame, as_of: dt.date, days: int = 8, status: str = "completed"
) -> DataFrame:
    """Orders with ``status`` placed at or after midnight of ``as_of - days``; no upper bound.

    The date bound compares the bare ``order_date`` column, so it reaches the scan.
    """
    since = as_of - dt.timedelta(days=days)
    wanted = status.strip().lower()
    return orders.where(F.col("order_date") >= _midnight(since)).where(
        F.lower(F.trim(F.col("status"))) == wanted
    )


def recent_completed_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    days: int = 8,
    status: str = "completed",
) -> DataFrame:
    """Accepted orders with a chosen status since midnight ``days`` before ``as_of``."""
    orders = accepted_retail(spark, data_dir, since=as_of - dt.timedelta(days=days)).orders
    return recent_orders(orders, as_of, days, status)


def completed_lines(r: RetailTables, since: dt.date | None = None) -> DataFrame:
    """Accepted lines of completed orders with the order date; optionally from ``since``."""
    o = r.orders.where(F.col("status") == "completed")
    if since is not None:
        o = o.where(F.col("order_date") >= _midnight(since))
    return lines_of(r, o, ["order_date"])


def product_day_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Per product and calendar day (and ``by``): revenue in cents, units and returned units.

    Returned lines still count as revenue; a NULL ``returned`` counts as not returned.
    """
    qty = F.col("quantity").cast("long")
    return lines.groupBy("product_id", F.to_date("order_date").alias("metric_date"), *by).agg(
        F.sum(qty * cents("price")).alias("revenue_cents"),
        F.sum(qty).alias("total_units"),
        F.sum(F.when(F.col("returned"), qty).otherwise(F.lit(0).cast("long"))).alias(
            "returned_units"
        ),
    )


def daily_sales_frame(r: RetailTables) -> DataFrame:
    """Revenue, units and returned units per product and day over all completed orders."""
    t = known_products(product_day_totals(completed_lines(r)), r)
    return t.select(
        "product_id",
        "metric_date",
        from_cents("revenue_cents", 22).alias("gross_revenue"),
        "total_units",
        "returned_units",
    )


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and returned units per product and day over all completed orders."""
    r = accepted_retail(spark, data_dir)
    return daily_sales_frame(r)


def mart_candidates(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Mart measures for every product-day of ``totals``, exact and rounded.

    ``avg_7d_revenue`` averages the row and up to six earlier rows of the product (rows,
    not days). Inventory days are stock times list price over the rolling average,
    computed as one exact ratio. Rounded columns are decimals at the mart's scales;
    ``*_exact`` columns hold the unrounded values as doubles.
    """
    frame = Window.partitionBy("product_id").orderBy("metric_date").rowsBetween(
        1 - MART_ROLLING_ROWS, 0
    )
    t = totals.withColumn("wsum_cents", F.sum("revenue_cents").over(frame)).withColumn(
        "wn", F.count(F.lit(1)).over(frame)
    )
    t = t.join(products.select("product_id", "price", "current_inventory"), "product_id")
    inv_num = F.col("current_inventory").cast("long") * cents("price") * F.col("wn")
    wsum = F.col("wsum_cents")
    return t.select(
        "metric_date",
        "product_id",
        from_cents("revenue_cents", 38).alias("gross_revenue"),
        from_cents(round_half_up_ratio(F.col("wsum_cents"), F.col("wn"), 0), 38).alias(
            "avg_7d_revenue"
        ),
        round_half_up_ratio(F.col("returned_units"), F.col("total_units"), 4).alias("return_rate"),
        F.when(wsum != 0, round_half_up_ratio(inv_num, wsum, 1)).alias("inventory_days"),
        (F.col("revenue_cents").cast("double") / 100).alias("gross_revenue_exact"),
        (wsum.cast("double") / F.col("wn") / 100).alias("avg_7d_revenue_exact"),
        (F.col("returned_units").cast("double") / F.col("total_units")).alias("return_rate_exact"),
        F.when(wsum != 0, inv_num.cast("double") / wsum.cast("double")).alias(
            "inventory_days_exact"
        ),
    )


def _overflows() -> Column:
    """Names of the measures that don't fit their type."""
    return F.array_compact(
        F.array(
            *[
                F.when(F.abs(name) > F.lit(limit), F.lit(f"{name}_overflow"))
                for name, limit in MART_LIMITS.items()
            ]
        )
    )


def mart_rows(candidates: DataFrame) -> DataFrame:
    """Mart rows with the declared types; rows with a measure that overflows are left out."""
    return candidates.where(F.size(_overflows()) == 0).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA.fields]
    )


def mart_overflow(candidates: DataFrame) -> DataFrame:
    """Candidate rows left out of the mart because a measure doesn't fit its type."""
    return candidates.where(F.size(_overflows()) > 0).select(
        "metric_date", "product_id", "gross_revenue", "avg_7d_revenue", "return_rate",
        "inventory_days", _overflows().alias("rules"),
    )


def week_candidates(lines: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Product-days that a refresh writes, from the completed lines of its read."""
    c = mart_candidates(product_day_totals(lines), products)
    return c.where(F.col("metric_date") >= F.lit(as_of - dt.timedelta(days=7)))


def refresh_candidates(r: RetailTables, as_of: dt.date, lookback_days: int = 8) -> DataFrame:
    """Product-days written by a refresh: read from ``as_of - lookback``, keep ``>= as_of - 7``."""
    lines = completed_lines(r, since=as_of - dt.timedelta(days=lookback_days))
    return week_candidates(lines, r.products, as_of)


def day_before(candidates: DataFrame, as_of: dt.date) -> DataFrame:
    """The part of a weekly refresh that the daily one writes."""
    return candidates.where(F.col("metric_date") == F.lit(as_of - dt.timedelta(days=1)))


def read_sales_fact(spark: SparkSession, fact_path: str, since: dt.date) -> DataFrame:
    """Stored lines of orders placed from ``since``; other days' folders are not read."""
    return read_runs(spark, fact_path, SALES_FACT_SCHEMA).where(F.col("order_day") >= F.lit(since))


def stored_or_raw_week(
    spark: SparkSession, data_dir: str, as_of: dt.date, fact_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """Candidates of the weekly refresh, and the products.

    Lines come from the stored sales fact table if its path is given, else from the raw tables.
    """
    since = as_of - dt.timedelta(days=8)
    if fact_path is None:
        r = accepted_retail(spark, data_dir, since=since)
        return refresh_candidates(r, as_of), r.products
    products = validate_products(read_table(spark, data_dir, "products")).accepted
    lines = read_sales_fact(spark, fact_path, since).where(F.col("status") == "completed")
    return week_candidates(lines, products, as_of), products


def mart_outcomes(candidates: DataFrame) -> DataFrame:
    """Mart rows and the rows kept out of it, told apart by ``outcome``, from one pass."""
    within = [F.coalesce(F.abs(name) <= F.lit(limit), F.lit(True)) for name, limit in MART_LIMITS.items()]
    judged = candidates.withColumn("fits", reduce(Column.__and__, within))
    fits = F.col("fits")
    measures = [f for f in MART_SCHEMA.fields if f.name not in MART_KEYS]
    return judged.select(
        *MART_KEYS,
        *[F.when(fits, F.col(f.name)).cast(f.dataType).alias(f.name) for f in measures],
        F.when(~fits, F.struct(*[f.name for f in measures], _overflows().alias("rules"))).alias("rejected"),
        F.when(fits, ACCEPTED).otherwise(QUARANTINED).alias("outcome"),
    )


def write_mart_run(spark: SparkSession, candidates: DataFrame, mart_path: str) -> str:
    """Write a run of the mart and its quarantine, by date; it still has to be published.

    Rows are gathered by date in partitions of a size that Spark chooses. Sorting them into ranges
    would compute them twice, once for a sample.
    """
    rows = mart_outcomes(candidates).hint("rebalance", "metric_date")
    return write_run(spark, rows, mart_path, ["metric_date"])


def apply_refresh(
    spark: SparkSession, candidates: DataFrame, mart_path: str, label: str | None = None
) -> DataFrame:
    """Upsert a refresh's rows into the mart, quarantine its overflow rows, return the former."""
    run = write_mart_run(spark, candidates, mart_path)
    batch = read_run(spark, mart_path, MART_SCHEMA, run).drop("run")
    assert_unique(batch, MART_KEYS)
    publish_run(spark, mart_path, run, label=label)
    return batch


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored mart as its published runs leave it."""
    return read_runs(spark, mart_path, MART_SCHEMA, MART_KEYS)


def refresh_mart_week(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    mart_path: str | None = None,
    fact_path: str | None = None,
) -> DataFrame:
    """Weekly load: upsert product-days from ``as_of - 7`` computed from an 8-day read.

    With the path of the stored sales fact table, only its last days are read.
    """
    path = mart_path or fresh_dir(spark, "mart")
    candidates, _ = stored_or_raw_week(spark, data_dir, as_of, fact_path)
    return apply_refresh(spark, candidates, path)


def refresh_mart_daily(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    mart_path: str | None = None,
    fact_path: str | None = None,
) -> DataFrame:
    """Daily load: the weekly computation, upserting only ``as_of - 1``."""
    path = mart_path or fresh_dir(spark, "mart")
    candidates, _ = stored_or_raw_week(spark, data_dir, as_of, fact_path)
    return apply_refresh(spark, day_before(candidates, as_of), path)


def mart_history_candidates(r: RetailTables) -> DataFrame:
    """Candidates over every completed order, rolling revenue over full history."""
    lines = completed_lines(RetailTables(r.products, r.orders.where(F.col("order_date").isNotNull()), r.items))
    return mart_candidates(product_day_totals(lines), r.products)


def mart_history(r: RetailTables) -> DataFrame:
    """The whole product-day mart, computed from all completed orders."""
    return mart_rows(mart_history_candidates(r))


def rebuild_mart_history(
    spark: SparkSession, data_dir: str, mart_path: str | None = None
) -> DataFrame:
    """Replace the whole mart, partitioned by ``metric_date``, and quarantine overflow rows.

    The rebuild reads only the source tables, so dates that no longer have sales disappear.
    Until it is published, readers keep seeing the old mart.
    """
    path = mart_path or fresh_dir(spark, "mart")
    run = write_mart_run(spark, mart_history_candidates(accepted_retail(spark, data_dir)), path)
    publish_run(spark, path, run, complete=True)
    return read_mart(spark, path)


def mart_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-days whose rounded measures do not fit the mart's decimal types."""
    c = mart_history_candidates(accepted_retail(spark, data_dir))
    checks = F.array(
        *[
            F.when(
                F.col(name) > F.lit(limit),
                F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_exact").alias("value")),
            )
            for name, limit in MART_LIMITS.items()
        ]
    )
    return (
        c.select("metric_date", "product_id", F.explode(F.array_compact(checks)).alias("v"))
        .select("metric_date", "product_id", "v.column_name", "v.value")
    )


# --- views over the mart -----------------------------------------------------------


def with_product(metrics: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join adding product name and category (the dimension is small)."""
    return metrics.join(products.select("product_id", "product_name", "category"), "product_id")


def weekly_product_attention(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    fact_path: str | None = None,
) -> DataFrame:
    """Last week's product-days with revenue, return rate, days of stock and a status flag."""
    candidates, products = stored_or_raw_week(spark, data_dir, as_of, fact_path)
    rows = with_product(mart_rows(candidates), products)
    return rows.select(
        "product_id", "product_name", "category", "metric_date", "gross_revenue",
        "avg_7d_revenue", "return_rate", "inventory_days",
        status_flag("return_rate", "inventory_days").alias("status_flag"),
    )


def dashboard_frame(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Mart rows with product attributes, return percentage, status flag and growth."""
    w = Window.partitionBy("product_id").orderBy("metric_date")
    gross = F.col("gross_revenue")
    return with_product(mart, products).select(
        "product_id", "product_name", "category", "metric_date", "gross_revenue",
        "avg_7d_revenue",
        F.round(F.col("return_rate") * 100, 2).cast("decimal(7,2)").alias("return_pct"),
        "inventory_days",
        status_flag("return_rate", "inventory_days").alias("status_flag"),
        growth(gross, w, 7).alias("wow_growth"),
        growth(gross, w, 365).alias("yoy_growth"),
    )


def mart_and_products(
    spark: SparkSession, data_dir: str, mart_path: str | None
) -> tuple[DataFrame, DataFrame]:
    """The mart, stored or computed from all orders if no path is given, and the products."""
    r = accepted_retail(spark, data_dir)
    return (read_mart(spark, mart_path) if mart_path else mart_history(r)), r.products


def product_dashboard(
    spark: SparkSession, data_dir: str, mart_path: str | None = None
) -> DataFrame:
    """BI view over the mart, published as the ``product_dashboard`` view."""
    view = dashboard_frame(*mart_and_products(spark, data_dir, mart_path))
    return publish_view(view, "product_dashboard")


def product_performance_7d(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    mart_path: str | None = None,
) -> DataFrame:
    """Last week of the dashboard; yearly growth looks back over full history first."""
    d = dashboard_frame(*mart_and_products(spark, data_dir, mart_path))
    out = d.where(F.col("metric_date") >= F.lit(as_of - dt.timedelta(days=7))).select(
        "product_id", "product_name", "category", "metric_date", "gross_revenue",
        "avg_7d_revenue", "return_pct", "inventory_days", "yoy_growth",
    )
    return publish_view(out, "product_performance_7d")


def latest_dashboard_rows(
    spark: SparkSession, data_dir: str, n: int = 100, mart_path: str | None = None
) -> DataFrame:
    """The newest ``n`` dashboard rows, newest date first, then product id."""
    d = dashboard_frame(*mart_and_products(spark, data_dir, mart_path))
    return d.orderBy(F.col("metric_date").desc(), F.col("product_id").asc()).limit(n)


EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("metric_date", T.DateType()),
        T.StructField("gross_revenue", T.DecimalType(12, 2)),
        T.StructField("avg_7d_revenue", T.DecimalType(12, 2)),
        T.StructField("return_rate", T.DecimalType(5, 4)),
        T.StructField("inventory_days", T.DecimalType(5, 1)),
    ]
)


def export_metrics_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, mart_path: str | None = None
) -> DataFrame:
    """Write the eight-column mart extract as a CSV folder and return it read back."""
    out = out_dir or fresh_dir(spark, "export_metrics_csv")
    extract = with_product(*mart_and_products(spark, data_dir, mart_path)).select(
        [f.name for f in EXPORT_SCHEMA.fields]
    )
    write_csv(extract, out)
    return read_csv(spark, out, EXPORT_SCHEMA)


def _mart_growth(
    spark: SparkSession, data_dir: str, mart_path: str | None, offset: int, name: str
) -> DataFrame:
    mart, _ = mart_and_products(spark, data_dir, mart_path)
    w = Window.partitionBy("product_id").orderBy("metric_date")
    return mart.select(
        "metric_date", "product_id", "gross_revenue",
        growth(F.col("gross_revenue"), w, offset).alias(name),
    )


def wow_growth(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Revenue growth against the product's mart row seven rows earlier."""
    return _mart_growth(spark, data_dir, mart_path, 7, "wow_growth")


def yoy_growth(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Revenue growth against the product's mart row 365 rows earlier."""
    return _mart_growth(spark, data_dir, mart_path, 365, "yoy_growth")


def dod_growth(spark: SparkSession, data_dir: str, mart_path: str | None = None) -> DataFrame:
    """Revenue growth against the product's previous mart row."""
    return _mart_growth(spark, data_dir, mart_path, 1, "dod_growth")


def inventory_turnover(
    spark: SparkSession, data_dir: str, mart_path: str | None = None
) -> DataFrame:
    """365 divided by the stored inventory days, per mart row."""
    mart, _ = mart_and_products(spark, data_dir, mart_path)
    days = F.col("inventory_days")
    return mart.select(
        "metric_date", "product_id", "inventory_days",
        F.try_divide(F.lit(365.0), F.when(days != 0, days.cast("double"))).alias(
            "inventory_turnover"
        ),
    )


def inventory_days_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock over the seven-row average of units sold, per product and day."""
    r = accepted_retail(spark, data_dir)
    daily = daily_sales_frame(r)
    frame = Window.partitionBy("product_id").orderBy("metric_date").rowsBetween(-6, 0)
    avg_units = F.avg(F.col("total_units").cast("double")).over(frame)
    joined = daily.join(r.products.select("product_id", "current_inventory"), "product_id")
    with_avg = joined.withColumn("avg_7d_units", avg_units)
    return with_avg.select(
        "product_id", "metric_date", "total_units", "avg_7d_units",
        F.try_divide(
            F.col("current_inventory").cast("double"),
            F.when(F.col("avg_7d_units") != 0, F.col("avg_7d_units")),
        ).alias("inventory_days"),
    )


def daily_order_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    fact_path: str | None = None,
) -> DataFrame:
    """Distinct orders, units and revenue per product and day since ``as_of - 7``, any status."""
    since = as_of - dt.timedelta(days=7)
    if fact_path is None:
        r = accepted_retail(spark, data_dir, since=since)
        lines = lines_of(r, r.orders.where(F.col("order_date") >= _midnight(since)), ["order_date"])
    else:
        lines = read_sales_fact(spark, fact_path, since)
    qty = F.col("quantity").cast("long")
    counts = lines.groupBy("product_id", F.to_date("order_date").alias("metric_date")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(qty).alias("total_units"),
        from_cents(F.sum(qty * cents("price")), 22).alias("revenue"),
    )
    return counts if fact_path else known_products(counts, r)


def return_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines, units and revenue per product category and normalised reason."""
    r = accepted_retail(spark, data_dir)
    reason = F.lower(F.regexp_replace(F.col("return_reason"), r"^\s+|\s+$", ""))
    returned = RetailTables(r.products, r.orders, r.items.where(F.col("returned")))
    qty = F.col("quantity").cast("long")
    label = F.when(reason.isNull() | (reason == ""), F.lit("unspecified")).otherwise(reason)
    per_product = lines_of(returned, r.orders, []).groupBy("product_id", label.alias("reason")).agg(
        F.count(F.lit(1)).alias("returned_lines"),
        F.sum(qty).alias("returned_units"),
        F.sum(qty * cents("price")).alias("returned_cents"),
    )
    return (
        per_product.join(r.products.select("product_id", "category"), "product_id")
        .groupBy("category", "reason")
        .agg(
            F.sum("returned_lines").alias("returned_lines"),
            F.sum("returned_units").alias("returned_units"),
            from_cents(F.sum("returned_cents"), 22).alias("returned_revenue"),
        )
    )


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, units and products sold per category and day."""
    r = accepted_retail(spark, data_dir)
    daily = daily_sales_frame(r).join(
        r.products.select("product_id", "category"), "product_id"
    )
    return daily.groupBy("category", "metric_date").agg(
        F.sum("gross_revenue").cast("decimal(22,2)").alias("gross_revenue"),
        F.sum("total_units").alias("total_units"),
        F.sum("returned_units").alias("returned_units"),
        F.count_distinct("product_id").alias("products_sold"),
    )


def product_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin per product and month at the catalog's cost; NULL where that is unknown."""
    r = accepted_retail(spark, data_dir)
    monthly = daily_sales_frame(r).groupBy(
        "product_id", F.trunc("metric_date", "month").alias("month")
    ).agg(
        F.sum("total_units").alias("units"),
        F.sum("gross_revenue").cast("decimal(22,2)").alias("revenue"),
    )
    cost = (F.col("units").cast("decimal(20,0)") * F.col("cost")).cast("decimal(28,2)")
    margin = (F.col("revenue") - F.col("cost_total")).cast("decimal(29,2)")
    rate = F.col("margin").cast("double") / F.when(F.col("revenue") != 0, F.col("revenue").cast("double"))
    return (
        monthly.join(r.products.select("product_id", "product_name", "category", "cost"), "product_id")
        .withColumn("cost_total", cost)
        .withColumn("margin", margin)
        .select(
            "product_id", "month", "product_name", "category", "units", "revenue", "cost_total",
            "margin", rate.alias("margin_rate"),
        )
    )


def late_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per product and day that arrived after that day's daily refresh."""
    r = accepted_retail(spark, data_dir)
    o = r.orders.where(F.col("status") == "completed").withColumn(
        "metric_date", F.to_date("order_date")
    )
    day_start = F.col("metric_date").cast("timestamp_ntz")
    late = o.where(F.col("ingested_at") >= F.date_add("metric_date", 1).cast("timestamp_ntz"))
    lines = lines_of(
        r, late.withColumn("day_start", day_start), ["metric_date", "ingested_at", "day_start"]
    )
    qty = F.col("quantity").cast("long")
    delay = F.expr("timestampdiff(SECOND, day_start, ingested_at)")
    impact = lines.groupBy("product_id", "metric_date").agg(
        F.count_distinct("order_id").alias("late_orders"),
        F.sum(qty).alias("late_units"),
        from_cents(F.sum(qty * cents("price")), 22).alias("late_revenue"),
        F.max(F.floor(delay / 86400)).cast("int").alias("max_delay_days"),
    )
    return known_products(impact, r)


# --- product dimension (type 1) ----------------------------------------------------

DIMENSION_ATTRS = ["product_name", "category", "price", "cost", "current_inventory", "supplier_id"]


def upsert_dimension(current: DataFrame, changes: DataFrame, now: dt.datetime) -> Validation:
    """Type 1 update of the product dimension; returns the new dimension and ignored changes.

    A change without name, category or a positive price is ignored. Per product the
    latest change applies (ties: greatest name, then greatest price). New ids get
    ``created_at = now`` and no ``updated_at``; an existing id whose attributes differ
    (NULL equal to NULL) takes the change and ``updated_at = now``; otherwise the row
    is unchanged. The choice of the winning change is an aggregate, not a window, so a
    product with very many changes is reduced map-side.
    """
    bad = (
        F.col("product_name").isNull()
        | F.col("category").isNull()
        | F.col("price").isNull()
        | (F.col("price") <= 0)
    )
    ignored = changes.where(bad).withColumn("rules", F.array(F.lit("invalid_change")))
    valid = changes.where(~bad)
    order_key = F.struct(
        F.col("changed_at"), F.col("product_name"), F.col("price"),
        F.col("cost"), F.col("current_inventory"), F.col("supplier_id"), F.col("category"),
    )
    latest = valid.groupBy("product_id").agg(F.max(order_key).alias("w")).select(
        "product_id", *[F.col(f"w.{c}").alias(f"new_{c}") for c in DIMENSION_ATTRS]
    )
    joined = current.withColumn("_current", F.lit(True)).join(latest, "product_id", "full_outer")
    existing = F.col("_current").isNotNull()
    differs = F.lit(False)
    for c in DIMENSION_ATTRS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
    take_change = F.col("new_product_name").isNotNull() & (~existing | differs)
    now_lit = F.lit(now).cast("timestamp_ntz")
    out = joined.select(
        "product_id",
        *[F.when(take_change, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in DIMENSION_ATTRS],
        F.when(~existing, now_lit).otherwise(F.col("created_at")).alias("created_at"),
        F.when(~existing, F.lit(None).cast("timestamp_ntz"))
        .when(take_change, now_lit)
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )
    return Validation(out.select(PRODUCT_COLUMNS), ignored)


def upsert_product_dimension(
    spark: SparkSession,
    data_dir: str,
    now: dt.datetime = DEFAULT_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply ``product_updates`` to ``products`` and replace the stored dimension."""
    out = out_dir or fresh_dir(spark, "product_dimension")
    current = read_table(spark, data_dir, "products").select(PRODUCT_COLUMNS)
    changes = read_table(spark, data_dir, "product_updates")
    v = upsert_dimension(current, changes, now)
    write_table(v.rejected, f"{out}/ignored_changes")
    write_table(v.accepted, f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def dimension_versions(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each product with the period in which it was valid (type 2).

    A catalog row is a version from its last update on, a change from its own time on. Of
    several versions at one time a change wins, then the greatest values. A version equal
    to the one before it is dropped.
    """
    order = ["product_name", "price", "category", "cost", "current_inventory", "supplier_id"]
    stored = current.select(
        "product_id", F.coalesce("updated_at", "created_at").alias("valid_from"),
        F.struct(F.lit(False).alias("changed"), *order).alias("version"),
    )
    changed = changes.select(
        "product_id", F.col("changed_at").alias("valid_from"),
        F.struct(F.lit(True).alias("changed"), *order).alias("version"),
    )
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    values = F.struct(*[f"version.{c}" for c in DIMENSION_ATTRS])
    return (
        stored.unionByName(changed)
        .groupBy("product_id", "valid_from").agg(F.max("version").alias("version"))
        .withColumn("values", values)
        .withColumn("before", F.lag("values").over(in_time))
        .where(~F.col("values").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(in_time))
        .select("product_id", *[f"values.{c}" for c in DIMENSION_ATTRS], "valid_from", "valid_to")
    )


def product_dimension_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the history of product changes beside the dimension; quarantine ignored changes."""
    out = f"{out_dir or fresh_dir(spark, 'product_dimension')}/history"
    changes = read_table(spark, data_dir, "product_updates")
    valid = F.coalesce(
        F.col("product_name").isNotNull() & F.col("category").isNotNull() & (F.col("price") > 0),
        F.lit(False),
    )
    history = dimension_versions(read_table(spark, data_dir, "products"), changes.where(valid))
    ignored = changes.where(~valid).withColumnRenamed("changed_at", "valid_from")
    rows = history.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
        ignored.withColumn("outcome", F.lit(QUARANTINED)), allowMissingColumns=True
    )
    run = write_run(spark, rows, out, [])
    publish_run(spark, out, run, complete=True)
    return read_runs(spark, out, history.schema, ["product_id", "valid_from"])


# --- replays of the incremental loads ------------------------------------------------

REPLAY_SCHEMA = struct(
    ("product_id", T.LongType()), ("metric_date", T.DateType()), ("revenue_cents", T.DecimalType(38, 0)),
    ("total_units", T.LongType()), ("returned_units", T.LongType()), ("as_of", T.DateType()),
)


def order_visibility(orders: DataFrame, before: dt.date) -> DataFrame:
    """Accepted order versions ingested before ``before``, each with the time it stops counting.

    An order counts from its arrival (``ingested_at``) until a differing version of it arrives
    (``until``, NULL for never): from then on its key is ambiguous and neither version is accepted.
    """
    c = ORDERS_CONTRACT
    orders = orders.where(F.col("ingested_at") < _midnight(before)).select(c.columns)
    version = F.struct("ingested_at", *[name for name in c.columns if name != "ingested_at"])
    ends = orders.groupBy("order_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    same = F.col("first").eqNullSafe(F.col("last"))
    changed = ends.where(~same).select("order_id", "first")
    until = (
        orders.withColumn("version", version).join(changed, "order_id")
        .where(~F.col("version").eqNullSafe(F.col("first")))
        .groupBy("order_id").agg(F.min("ingested_at").alias("until"))
    )
    never = F.lit(None).cast("timestamp_ntz").alias("until")
    versions = ends.where(same).select("first.*", never).unionByName(
        changed.join(until, "order_id").select("first.*", "until")
    )
    return versions.where(F.size(broken_rules(c.rules())) == 0).withColumn("status", normalized_status())


def replay_totals(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """What every refresh from ``start`` to ``end`` reads, from one pass over the raw tables.

    The totals of :func:`product_day_totals` with the refresh's ``as_of``. Lines are added up by the
    span of refreshes that see them before they are repeated for each of these.
    """
    raw = read_table(spark, data_dir, "shop_orders")
    recent = raw.where(F.col("order_date") >= _midnight(start - dt.timedelta(days=8))).select("order_id")
    orders = order_visibility(raw.join(recent, "order_id", "left_semi"), end)
    first = F.greatest(F.lit(start), F.date_add(F.to_date("ingested_at"), 1))
    last = F.least(F.lit(end), F.to_date("until"), F.date_add(F.to_date("order_date"), 8))
    seen = (
        orders.where(F.col("status") == "completed")
        .select("order_id", F.to_date("order_date").alias("order_date"), first.alias("first"), last.alias("last"))
        .where(F.col("first") <= F.col("last"))
    )
    items = read_table(spark, data_dir, "order_items")
    in_scope = items.join(seen.select("order_id"), "order_id", "left_semi").select("order_item_id")
    lines = seen.join(
        validate_items_rows(items.join(in_scope, "order_item_id", "left_semi")).accepted, "order_id"
    )
    sums = [F.sum(name).alias(name) for name in ("revenue_cents", "total_units", "returned_units")]
    return (
        product_day_totals(lines, "first", "last")
        .withColumn("as_of", F.explode(F.sequence("first", "last")))
        .groupBy("as_of", "product_id", "metric_date")
        .agg(*sums)
    )


def replay_refresh(
    spark: SparkSession,
    data_dir: str,
    start: dt.date,
    end: dt.date,
    mart_path: str,
    daily: bool,
) -> DataFrame:
    """Run the daily or weekly refresh for each ``as_of`` from ``start`` to ``end``.

    Each run sees the tables as they stood at midnight of its ``as_of``: orders ingested later are
    not visible, and a conflicting version that arrives later does not reject an order
    retroactively. The raw tables are read once, into a small stored table of what each run
    reads. Publishing a run also records its day, so a restart resumes at the first unfinished one.
    """
    inputs = f"{mart_path}/replays/{start.isoformat()}_{end.isoformat()}"
    if not published_runs(spark, inputs):
        products = validate_products(read_table(spark, data_dir, "products")).accepted
        write_table(products, f"{inputs}/products")
        totals = replay_totals(spark, data_dir, start, end).withColumn("outcome", F.lit(ACCEPTED))
        publish_run(spark, inputs, write_run(spark, totals, inputs, ["as_of"]), complete=True)
    products = spark.read.schema(PRODUCTS_CONTRACT.schema).parquet(f"{inputs}/products")
    totals = read_runs(spark, inputs, REPLAY_SCHEMA)
    done = {r.label for r in published_runs(spark, mart_path)}
    day = start
    while day <= end:
        label = f"replay of {day.isoformat()}"
        if label not in done:
            seen = totals.where(F.col("as_of") == F.lit(day)).drop("as_of")
            week = mart_candidates(seen, products).where(
                F.col("metric_date") >= F.lit(day - dt.timedelta(days=7))
            )
            apply_refresh(spark, day_before(week, day) if daily else week, mart_path, label)
        day += dt.timedelta(days=1)
    return read_mart(spark, mart_path)


def replay_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = DEFAULT_REPLAY[0],
    end: dt.date = DEFAULT_REPLAY[1],
    mart_path: str | None = None,
) -> DataFrame:
    """Replay the daily load over a range of days, each run seeing only what had arrived."""
    path = mart_path or fresh_dir(spark, "mart")
    return replay_refresh(spark, data_dir, start, end, path, daily=True)


def replay_weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = DEFAULT_REPLAY[0],
    end: dt.date = DEFAULT_REPLAY[1],
    mart_path: str | None = None,
) -> DataFrame:
    """Replay the weekly load over a range of days; later runs overwrite earlier ones."""
    path = mart_path or fresh_dir(spark, "mart")
    return replay_refresh(spark, data_dir, start, end, path, daily=False)

