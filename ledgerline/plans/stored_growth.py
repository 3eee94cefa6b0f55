"""Revenue growth kept beside the stored mart and continued with each of its runs.

Growth compares a product-day with the product's row 1, 7 and 365 rows earlier. A nightly
refresh changes only the last days, so each product's newest rows are kept as one array. An
update reads those arrays and the mart's new runs, not the mart's history, and adds the
growth of every row from a product's first changed day on.

The whole mart is read only if it was rebuilt or compacted, or if a run changed days so old
that the rows kept don't reach far enough back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.windows import relative_change
from ledgerline.plans.retail import MART_KEYS, MART_SCHEMA, read_mart
from ledgerline.sources.runs import current_runs, publish_run, published_runs, read_run, write_run
from ledgerline.sources.sinks import ACCEPTED

OFFSETS = {"dod_growth": 1, "wow_growth": 7, "yoy_growth": 365}
ROWS_BEFORE = max(OFFSETS.values())
ROWS_KEPT = ROWS_BEFORE + 31  # later runs may also change a product's last 31 rows
NEWEST = "newest"  # outcome of each product's last row, which carries the rows kept
KEPT_SCHEMA = T.ArrayType(T.StructType([MART_SCHEMA["metric_date"], MART_SCHEMA["gross_revenue"]]))
GROWTH_SCHEMA = T.StructType(
    [MART_SCHEMA[name] for name in (*MART_KEYS, "gross_revenue")]
    + [T.StructField(name, T.DoubleType()) for name in OFFSETS]
)
STORED_SCHEMA = (
    T.StructType([*GROWTH_SCHEMA.fields]).add("rows_kept", KEPT_SCHEMA).add("from_first", "boolean")
)


def changed_rows(spark: SparkSession, mart_path: str, runs: list[str]) -> DataFrame:
    """The mart's rows that ``runs`` wrote, each as the latest of them has it."""
    rows = read_run(spark, mart_path, MART_SCHEMA, *runs)
    return rows.groupBy(*MART_KEYS).agg(F.max_by("gross_revenue", "run").alias("gross_revenue"))


def newest_rows(spark: SparkSession, growth_path: str) -> DataFrame:
    """Each product's newest mart rows, and whether they reach back to its first one."""
    runs = current_runs(spark, growth_path)
    last = read_run(spark, growth_path, STORED_SCHEMA, *runs, outcome=NEWEST)
    latest = F.max_by(F.struct("rows_kept", "from_first"), "run").alias("latest")
    return last.groupBy("product_id").agg(latest).select("product_id", "latest.*")


def continued(changed: DataFrame, kept: DataFrame | None) -> DataFrame:
    """One row per changed product: its known rows by date, and its first changed day."""
    day_rows = F.sort_array(F.collect_list(F.struct("metric_date", "gross_revenue")))
    products = changed.groupBy("product_id").agg(day_rows.alias("changed"))
    first_day = F.col("changed")[0]["metric_date"]
    if kept is None:
        return products.select(
            "product_id", first_day.alias("first_day"), F.col("changed").alias("known"),
            F.lit(True).alias("from_first"),
        )
    days = F.transform("changed", lambda row: row["metric_date"])
    unchanged = F.filter("rows_kept", lambda row: ~F.array_contains(days, row["metric_date"]))
    known = F.sort_array(F.concat(F.coalesce(unchanged, F.array().cast(KEPT_SCHEMA)), "changed"))
    return products.join(kept, "product_id", "left").select(
        "product_id", first_day.alias("first_day"), known.alias("known"),
        F.coalesce("from_first", F.lit(True)).alias("from_first"),
    )


def growth_rows(products: DataFrame) -> DataFrame:
    """Growth of each product's rows from its first changed day; the last one carries the rows kept."""
    known, n_known = F.col("known"), F.size("known")

    def with_growth(row: Column, at: Column) -> Column:
        changes = [
            relative_change(row["gross_revenue"], F.get(known, at - offset)["gross_revenue"]).alias(name)
            for name, offset in OFFSETS.items()
        ]
        is_last = at == n_known - 1
        kept = F.slice(known, F.greatest(n_known - ROWS_KEPT + 1, F.lit(1)), ROWS_KEPT)
        return F.struct(
            row["metric_date"].alias("metric_date"),
            row["gross_revenue"].alias("gross_revenue"),
            *changes,
            F.when(is_last, kept).alias("rows_kept"),
            F.when(is_last, F.col("from_first") & (n_known <= ROWS_KEPT)).alias("from_first"),
            F.when(is_last, F.lit(NEWEST)).otherwise(F.lit(ACCEPTED)).alias("outcome"),
        )

    first_day = F.col("first_day")
    rows = F.filter(F.transform(known, with_growth), lambda row: row["metric_date"] >= first_day)
    return products.select("product_id", F.inline(rows)).select(*STORED_SCHEMA.names, "outcome")


def read_growth(spark: SparkSession, growth_path: str, *runs: str) -> DataFrame:
    """The growth that the given runs wrote."""
    found = [read_run(spark, growth_path, GROWTH_SCHEMA, *runs, outcome=o) for o in (ACCEPTED, NEWEST)]
    return found[0].unionByName(found[1]).drop("run")


def update_growth(spark: SparkSession, mart_path: str, growth_path: str) -> DataFrame:
    """Continue the stored growth with the mart's new runs; return the rows this wrote.

    Without new runs nothing is written, and the rows of the last update are returned.
    """
    updates = published_runs(spark, growth_path)
    done = updates[-1].label if updates else ""
    new = [run for run in published_runs(spark, mart_path) if run.run > done]
    if not new:
        return read_growth(spark, growth_path, updates[-1].run)
    whole = not updates or any(run.complete for run in new)
    if not whole:
        changed = changed_rows(spark, mart_path, [run.run for run in new])
        products = continued(changed, newest_rows(spark, growth_path))
        before = F.size(F.filter("known", lambda row: row["metric_date"] < F.col("first_day")))
        whole = not products.where(~F.col("from_first") & (before < ROWS_BEFORE)).isEmpty()
    if whole:
        products = continued(read_mart(spark, mart_path), None)
    run = write_run(spark, growth_rows(products), growth_path, [])
    publish_run(spark, growth_path, run, complete=whole, label=new[-1].run)
    return read_growth(spark, growth_path, run)
