"""Adjusted closes: checked against traded closes, splits and dividends, and corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import write_table
from ledgerline.sources.tables import read_table

TOLERANCE = 0.01


def counts(value: str) -> Column:
    """Whether a price or amount is positive and finite."""
    x = F.col(value)
    return F.coalesce((x > 0) & ~F.isnan(x) & (x != float("inf")), F.lit(False))


def daily_actions(actions: DataFrame) -> DataFrame:
    """Rows (ticker, date, dividend, split) per ticker and ex-date with either."""
    kind = F.lower(F.regexp_replace("action", r"^\s+|\s+$", ""))
    value = {name: F.when(kind == name, F.col("value")) for name in ("dividend", "split")}
    return (
        actions.distinct()
        .where(counts("value") & kind.isin("dividend", "split"))
        .groupBy("ticker", F.col("ex_date").alias("date"))
        .agg(
            F.coalesce(F.sum(value["dividend"]), F.lit(0.0)).alias("dividend"),
            F.coalesce(F.product(value["split"]), F.lit(1.0)).alias("split"),
        )
    )


def with_expected_closes(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """``bars`` with ``expected_adj_close``, NULL where the close doesn't count.

    A ticker's bars and actions form one timeline. Going forward, each action finds the last close
    before it, which gives its factor; going back, each bar gathers the factors of later actions.
    """
    timeline = (
        bars.distinct().withColumn("is_bar", F.lit(True))
        .unionByName(daily_actions(actions).withColumn("is_bar", F.lit(False)), allowMissingColumns=True)
    )
    of_ticker = Window.partitionBy("ticker")
    # an action comes before the bar of its own day
    forward = of_ticker.orderBy("date", "is_bar").rowsBetween(Window.unboundedPreceding, -1)
    backward = of_ticker.orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, -1)
    close = F.when(counts("close"), F.col("close"))
    last_bar = F.max(F.when(F.col("is_bar"), F.col("date"))).over(of_ticker)
    factor = F.when(
        ~F.col("is_bar") & (F.col("date") <= F.col("last_bar")),
        (1 - F.col("dividend") / F.col("last_close")) / F.col("split"),
    )
    return (
        timeline.withColumn("last_close", F.last(close, ignorenulls=True).over(forward))
        .withColumn("last_bar", last_bar)
        .withColumn("factor", factor)
        .withColumn("later", F.coalesce(F.product("factor").over(backward), F.lit(1.0)))
        .where("is_bar")
        .select(*bars.columns, (close * F.col("later")).alias("expected_adj_close"))
    )


def repair_adjusted_closes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all bars with right adjusted closes; return the bars whose value was wrong."""
    out = out_dir or fresh_dir(spark, "adjusted_closes")
    bars = with_expected_closes(
        read_table(spark, data_dir, "traded_bars").select("ticker", "date", "close", "adj_close"),
        read_table(spark, data_dir, "corporate_actions"),
    )
    expected, stored = F.col("expected_adj_close"), F.col("adj_close")
    wrong = expected.isNotNull() & (
        stored.isNull() | F.isnan(stored) | (F.abs(stored - expected) > TOLERANCE)
    )
    write_table(bars.withColumn("wrong", wrong), f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    corrected = F.when(F.col("wrong"), expected).otherwise(stored)
    write_table(
        checked.select("ticker", "date", "close", corrected.alias("adj_close")), f"{out}/traded_bars.parquet"
    )
    return checked.where("wrong").drop("wrong")
