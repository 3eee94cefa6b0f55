"""Streaming loads: accepted orders and clean claims kept equal to their batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.plans.claims import (
    CLAIM_RAW_COLUMNS,
    CLAIMS_CLEAN_CONTRACT,
    clean_claims_frame,
    validate_claims,
)
from ledgerline.plans.retail import ORDERS_CONTRACT, normalized_status, validate_orders
from ledgerline.sources.tables import as_text
from ledgerline.streaming.keyed import keep_received, maintain_table, read_keyed_table

ORDERS_SCHEMA = ORDERS_CONTRACT.schema
CLAIMS_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CLAIM_RAW_COLUMNS])


def file_stream(
    spark: SparkSession, source_dir: str, schema, glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stream_load_orders(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate order headers as files arrive; returns the accepted orders.

    They equal the batch load of everything received. Progress lives in
    ``out_dir/_checkpoint``, so a restart resumes after the last committed micro-batch.
    """
    source = file_stream(spark, source_dir, ORDERS_SCHEMA, glob, max_files_per_trigger)
    keep_received(spark, source, out_dir)
    received = file_stream(
        spark, f"{out_dir}/received", ORDERS_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    maintain_table(
        spark, received, ORDERS_CONTRACT, out_dir,
        finish=lambda rows: rows.withColumn("status", normalized_status()),
    )
    return read_keyed_table(spark, out_dir, ORDERS_CONTRACT)


def rejected_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of :func:`stream_load_orders`: every received row not accepted, with rules."""
    received = spark.read.schema(ORDERS_SCHEMA).parquet(f"{out_dir}/received")
    return validate_orders(received).rejected


def stream_clean_claims(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean raw claims as files arrive; returns the clean claims.

    They equal the batch clean of everything received: a late row that differs from the
    other rows of its claim once cleaned removes the claim.
    """
    source = file_stream(spark, source_dir, CLAIMS_RAW_SCHEMA, glob, max_files_per_trigger)
    keep_received(spark, source, out_dir)
    received = file_stream(
        spark, f"{out_dir}/received", CLAIMS_RAW_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )
    maintain_table(
        spark, clean_claims_frame(as_text(received)), CLAIMS_CLEAN_CONTRACT, out_dir
    )
    return read_keyed_table(spark, out_dir, CLAIMS_CLEAN_CONTRACT)


def rejected_claims(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine of :func:`stream_clean_claims`: every cleaned row not accepted, with rules."""
    received = spark.read.schema(CLAIMS_RAW_SCHEMA).parquet(f"{out_dir}/received")
    return validate_claims(as_text(received)).rejected
