"""Market prices: cleaning of daily bars and per-ticker time-series measures.

Every measure is a window partitioned by ticker and ordered by date, so one shuffle on
the ticker feeds all of them. A ticker's history is bounded by the calendar (one row
per trading day), so no window partition grows with the number of tickers or rows.
Frames are counted in rows; missing trading days are not filled in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.windows import full_frame_mean
from ledgerline.sources.tables import read_price_bars, read_table

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
TRADING_DAYS = 252


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def one_bar_per_day(bars: DataFrame) -> DataFrame:
    """One row per ticker and date, NaN prices as NULL.

    When differing rows share a ticker and date, the one kept has the largest volume,
    then close, then open (NULL last). The choice is a grouped ``max`` over a struct,
    which aggregates map-side, so many copies of one key never meet in one task.
    """
    clean = bars.select(
        "ticker", "date", *[_nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume"
    )
    pick = F.max(
        F.struct("volume", "close", "open", "high", "low", "adj_close")
    ).alias("b")
    return clean.groupBy("ticker", "date").agg(pick).select(
        "ticker", "date", "b.open", "b.high", "b.low", "b.close", "b.adj_close", "b.volume"
    )


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Deduplicated bars with missing closes carried forward and missing volume as 0."""
    one = one_bar_per_day(bars)
    carried = F.last("close", ignorenulls=True).over(
        by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    )
    return one.select(
        "ticker", "date", "open", "high", "low",
        carried.alias("close"),
        "adj_close",
        F.coalesce(F.col("volume"), F.lit(0).cast("long")).alias("volume"),
        F.col("close").isNull().alias("close_filled"),
    )


def clean_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily bars: one row per ticker and date, closes carried forward."""
    return clean_bars(read_table(spark, data_dir, "price_bars"))


def price_volume_frame(bars: DataFrame, windows: tuple[int, ...] = (20, 50)) -> DataFrame:
    """Close, full-frame moving averages of the close, and volume per ticker and date."""
    one = one_bar_per_day(bars)
    w = by_ticker()
    return one.select(
        "ticker", "date", "close",
        *[full_frame_mean(F.col("close"), w, n).alias(f"sma{n}") for n in windows],
        "volume",
    )


def price_volume_series(
    spark: SparkSession,
    data_dir: str,
    tickers: list[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Price and volume series with 20- and 50-row moving averages, for the charts."""
    return price_volume_frame(read_price_bars(spark, data_dir, tickers, start, end))


def preview_bars(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct rows of the price table by date, then ticker."""
    bars = read_table(spark, data_dir, "price_bars").select(BAR_COLUMNS).distinct()
    return bars.orderBy(*[F.col(c).asc_nulls_first() for c in ["date", "ticker"] + BAR_COLUMNS[2:]]).limit(n)


def historical_volatility(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Annualised volatility: sample deviation of ``rows`` daily log returns times sqrt(252)."""
    bars = clean_price_bars(spark, data_dir)
    w = by_ticker()
    prev = F.lag("close").over(w)
    ratio = F.when((F.col("close") > 0) & (prev > 0), F.col("close") / prev)
    with_ret = bars.select("ticker", "date", F.log(ratio).alias("log_return"))
    frame = w.rowsBetween(1 - rows, 0)
    vol = F.when(
        F.count("log_return").over(frame) == rows,
        F.stddev_samp("log_return").over(frame) * F.lit(math.sqrt(TRADING_DAYS)),
    )
    return with_ret.select("ticker", "date", "log_return", vol.alias("volatility"))


def trend_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of days whose close moves in the same direction, per ticker.

    A run starts wherever the direction differs from the previous row's; a row without
    a direction (first row, missing close) belongs to no run and ends the one before.
    A running sum of run starts numbers the runs in one ordered pass.
    """
    bars = clean_price_bars(spark, data_dir)
    w = by_ticker()
    prev_close = F.lag("close").over(w)
    change = F.col("close") - prev_close
    direction = (
        F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "flat")
    )
    steps = bars.select("ticker", "date", "close", prev_close.alias("prev_close"),
                        direction.alias("direction"))
    prev_dir = F.lag("direction").over(w)
    starts = F.col("direction").isNotNull() & (
        prev_dir.isNull() | (prev_dir != F.col("direction"))
    )
    numbered = steps.withColumn(
        "run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.where(F.col("direction").isNotNull())
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.first("direction").alias("direction"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min_by("prev_close", "date").alias("base"),
            F.max_by("close", "date").alias("last"),
        )
        .select(
            "ticker", "start_date", "end_date", "direction", "days",
            (F.try_divide(F.col("last"), F.col("base")) - F.lit(1.0)).alias("period_return"),
        )
    )


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates where the 20-row average crosses the 50-row average (golden or death)."""
    series = price_volume_series(spark, data_dir)
    w = by_ticker()
    state = F.signum(F.col("sma20") - F.col("sma50"))
    with_state = series.withColumn("state", state).withColumn("prev", F.lag("state").over(w))
    prev = F.col("prev")
    cross = (
        F.col("state").isNotNull() & prev.isNotNull() & (F.col("state") != 0) & (prev != 0)
        & (F.col("state") != prev)
    )
    return with_state.where(cross).select(
        "ticker", "date",
        F.when(F.col("state") > 0, "golden").otherwise("death").alias("direction"),
        "close", "sma20", "sma50",
    )


def volume_spikes(spark: SparkSession, data_dir: str, rows: int = 20, factor: float = 3.0) -> DataFrame:
    """Days whose volume exceeds ``factor`` times the mean of the previous ``rows`` days."""
    bars = clean_price_bars(spark, data_dir)
    frame = by_ticker().rowsBetween(-rows, -1)
    avg = F.when(F.count("volume").over(frame) == rows, F.avg(F.col("volume").cast("double")).over(frame))
    with_avg = bars.select("ticker", "date", "volume", avg.alias("avg_volume_20"))
    return with_avg.where(
        (F.col("avg_volume_20") > 0) & (F.col("volume") > F.lit(factor) * F.col("avg_volume_20"))
    ).select(
        "ticker", "date", "volume", "avg_volume_20",
        (F.col("volume") / F.col("avg_volume_20")).alias("ratio"),
    )


def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall from the running peak close per ticker and calendar year.

    The peak is the highest cleaned close of the ticker up to and including the day,
    over its whole history; the drawdown is close / peak - 1. Per ticker and year the
    result is the smallest drawdown and the earliest date it occurred (the trough).
    The winner is chosen by a ``min`` over (drawdown, date), so no window or group
    grows beyond one ticker's trading days.
    """
    bars = clean_price_bars(spark, data_dir).where(F.col("close").isNotNull())
    peak = F.max("close").over(by_ticker().rowsBetween(Window.unboundedPreceding, 0))
    dd = bars.select(
        "ticker", "date",
        F.try_divide(F.col("close"), F.when(peak > 0, peak)).alias("ratio"),
    ).where(F.col("ratio").isNotNull())
    worst = F.min(F.struct((F.col("ratio") - 1.0).alias("dd"), F.col("date").alias("d")))
    return (
        dd.groupBy("ticker", F.year("date").alias("year"))
        .agg(worst.alias("w"))
        .select("ticker", "year", F.col("w.dd").alias("max_drawdown"), F.col("w.d").alias("trough_date"))
    )
