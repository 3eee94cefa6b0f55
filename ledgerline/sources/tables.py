"""Readers for the raw input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder. Readers
return lazy DataFrames; filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a nullable string with a lower-case name (staging tables are text)."""
    return df.select(
        [F.col(f"`{c}`").cast(T.StringType()).alias(c.lower()) for c in df.columns]
    )


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a staging table as text, whatever the header case.

    ``fmt`` is ``parquet`` or ``csv``; CSV is read with a header and no type inference.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    else:
        df = spark.read.format(fmt).load(path)
    return as_text(df)


SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("units_sold", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("total_revenue", T.DecimalType(12, 2)),
        T.StructField("region", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of a nine-column sales extract (title-case headers, quoted commas, UTF-8)."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("enforceSchema", True)
        .option("multiLine", True)  # names may hold line breaks; a file is one task
        .option("nullValue", "\u0000")  # an empty field is NULL, quoted empty text is text
        .csv(path)
    )


def read_price_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: list[str] | None = None,
    start=None,
    end=None,
) -> DataFrame:
    """Daily bars of the chosen tickers with ``start <= date < end`` (each bound optional)."""
    df = read_table(spark, data_dir, "price_bars")
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return df


def read_race_session(
    spark: SparkSession,
    data_dir: str,
    table: str,
    season: int | None = None,
    round_: int | None = None,
    session: str | None = None,
    series: str | None = None,
) -> DataFrame:
    """Results or laps (``table`` is ``race_results`` or ``race_laps``) of chosen sessions."""
    df = read_table(spark, data_dir, table)
    if series is not None:
        df = df.where(F.col("series") == series)
    if season is not None:
        df = df.where(F.col("season") == season)
    if round_ is not None:
        df = df.where(F.col("round") == round_)
    if session is not None:
        df = df.where(F.col("session") == session)
    return df
