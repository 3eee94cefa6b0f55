"""Races: session results and lap times per driver, standings and pace reports.

Results and laps are keyed by series, season, round, session and driver. Laps are
grouped per driver and session, so every aggregate is partial-then-final and no
group can exceed one driver's laps in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_race_session, read_table

SESSION_KEYS = ["series", "season", "round", "session", "driver"]
RACE_KEYS = ["series", "season", "round", "driver"]


def _drivers(df: DataFrame, drivers: list[str] | None) -> DataFrame:
    return df if drivers is None else df.where(F.col("driver").isin(list(drivers)))


def race_results(spark: SparkSession, data_dir: str, session: str = "R") -> DataFrame:
    """Distinct result rows of one session type (the race by default)."""
    return read_table(spark, data_dir, "race_results").where(F.col("session") == session).distinct()


def race_summary(
    spark: SparkSession, data_dir: str, session: str = "R", drivers: list[str] | None = None
) -> DataFrame:
    """Finishing position and points of the chosen drivers in each race.

    A driver who is not present yields no rows rather than an error.
    """
    res = _drivers(race_results(spark, data_dir, session), drivers)
    return res.select(
        "series", "season", "round", "driver",
        F.col("position").try_cast("int").alias("position"), "points",
    )


def lap_times_frame(laps: DataFrame, drivers: list[str] | None = None) -> DataFrame:
    """Distinct laps with lap time in seconds, keeping the milliseconds as a fraction."""
    laps = _drivers(laps.distinct(), drivers)
    seconds = (F.col("lap_time_ms").cast("decimal(18,0)") / F.lit(1000)).cast("decimal(18,3)")
    return laps.select(*SESSION_KEYS, "lap_number", seconds.alias("lap_time_s"))


def lap_times(spark: SparkSession, data_dir: str, drivers: list[str] | None = None) -> DataFrame:
    """Lap number and lap time in fractional seconds for every driver and session."""
    return lap_times_frame(read_table(spark, data_dir, "race_laps"), drivers)


def lap_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed laps, best, mean and sample deviation of lap times per driver and session."""
    laps = lap_times(spark, data_dir)
    t = F.col("lap_time_s").cast("double")
    return laps.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("lap_time_s").alias("timed_laps"),
        F.min(t).alias("best_lap_s"),
        F.avg(t).alias("mean_lap_s"),
        F.stddev_samp(t).alias("stdev_lap_s"),
    )


def lap_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile lap time per driver and session."""
    laps = lap_times(spark, data_dir).where(F.col("lap_time_s").isNotNull())
    t = F.col("lap_time_s").cast("double")
    return (
        laps.groupBy(*SESSION_KEYS)
        .agg(F.count(F.lit(1)).alias("timed_laps"), F.percentile_approx(t, [0.5, 0.9], accuracy).alias("q"))
        .select(*SESSION_KEYS, "timed_laps", F.col("q")[0].alias("p50_lap_s"), F.col("q")[1].alias("p90_lap_s"))
    )


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings per series: races, points, wins, podiums and championship rank."""
    res = race_results(spark, data_dir, "R")
    pos = F.col("position")
    per_driver = res.groupBy("series", "season", "driver").agg(
        F.count_distinct("round").alias("races"),
        F.sum("points").alias("points"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if((pos >= 1) & (pos <= 3)).alias("podiums"),
    )
    w = Window.partitionBy("series", "season").orderBy(
        F.col("points").desc(), F.col("wins").desc(), F.col("driver").asc()
    )
    return per_driver.withColumn("standing", F.row_number().over(w).cast("int"))


def race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_laps").distinct().where(F.col("session") == "R")


def compound_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race pace per driver and tyre compound over timed laps that are not pit laps."""
    laps = race_laps(spark, data_dir).where(
        F.col("lap_time_ms").isNotNull() & ~F.coalesce(F.col("pit_in"), F.lit(False))
    )
    t = F.col("lap_time_ms").cast("double") / 1000
    return laps.groupBy(*RACE_KEYS, "compound").agg(
        F.count(F.lit(1)).alias("laps"), F.avg(t).alias("mean_lap_s"), F.min(t).alias("best_lap_s")
    )


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops per driver and race: laps, stop count and first pit lap."""
    laps = race_laps(spark, data_dir)
    pit = F.coalesce(F.col("pit_in"), F.lit(False))
    return laps.groupBy(*RACE_KEYS).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(pit).alias("pit_stops"),
        F.min(F.when(pit, F.col("lap_number"))).alias("first_pit_lap"),
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places gained or lost per driver and race, from grid slot to finishing position."""
    res = race_results(spark, data_dir, "R")
    grid = F.col("grid_position").try_cast("int")
    pos = F.col("position").try_cast("int")
    return res.select(
        "series", "season", "round", "driver",
        grid.alias("grid_position"), pos.alias("position"),
        (grid - pos).alias("positions_gained"), "classified_position",
    )


def position_by_lap(spark: SparkSession, data_dir: str, session: str = "R") -> DataFrame:
    """Each driver's position after every lap of a race, from cumulative race time.

    A driver is placed on a lap only when every one of their laps so far has a time;
    positions rank the placed drivers by cumulative time (ties share a position). The
    running sum is one window per driver and race, the ranking one window per race and
    lap, so no window holds more than one race's drivers.
    """
    laps = read_table(spark, data_dir, "race_laps").distinct().where(F.col("session") == session)
    per_driver = Window.partitionBy(*SESSION_KEYS).orderBy("lap_number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    complete = F.count("lap_time_ms").over(per_driver) == F.count(F.lit(1)).over(per_driver)
    cum = laps.select(
        "series", "season", "round", "driver", "lap_number",
        F.when(complete, F.sum("lap_time_ms").over(per_driver)).alias("cum_ms"),
    ).where(F.col("cum_ms").isNotNull())
    per_lap = Window.partitionBy("series", "season", "round", "lap_number").orderBy("cum_ms")
    return cum.select(
        "series", "season", "round", "driver", "lap_number",
        (F.col("cum_ms") / 1000.0).alias("cumulative_s"),
        F.rank().over(per_lap).cast("int").alias("position"),
    )


def race_session_report(
    spark: SparkSession,
    data_dir: str,
    series: str | None = None,
    season: int | None = None,
    round_: int | None = None,
    session: str | None = None,
) -> DataFrame:
    """Each driver's result beside laps driven, best lap and gap to the session's best lap.

    Without parameters it reports all sessions. Drivers with only a result or only laps
    are listed too.
    """
    chosen = (season, round_, session, series)
    results = read_race_session(spark, data_dir, "race_results", *chosen).distinct()
    laps = read_race_session(spark, data_dir, "race_laps", *chosen).distinct()
    timed = F.when(F.col("lap_time_ms").isNotNull(), F.struct("lap_time_ms", "lap_number"))
    driven = laps.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("laps"), F.min(timed).alias("best")
    )
    seconds = F.col("best.lap_time_ms").cast("decimal(18,0)") / F.lit(1000)
    rows = results.join(driven, SESSION_KEYS, "full_outer").select(
        *SESSION_KEYS, "team", F.col("position").try_cast("int").alias("position"), "status",
        "points", F.coalesce("laps", F.lit(0).cast("long")).alias("laps"),
        seconds.cast("decimal(18,3)").alias("best_lap_s"),
        F.col("best.lap_number").alias("best_lap_number"),
    )
    of_session = Window.partitionBy("series", "season", "round", "session")
    gap = F.col("best_lap_s") - F.min("best_lap_s").over(of_session)
    return rows.withColumn("gap_s", gap.cast("decimal(18,3)"))
