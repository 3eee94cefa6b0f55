"""The whole claims job: audit, clean and store the raw tables, then report from the stored ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import claims
from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import publish_view, write_table

# The columns of the common report and their types.
REPORT_COLUMNS = {
    "item": "string", "claims": "bigint", "billed_total": "decimal(28,2)",
    "approved_total": "decimal(28,2)", "patient_pay_total": "decimal(28,2)",
}


def as_report(rows: DataFrame, name: str, **renamed: str) -> DataFrame:
    """``rows`` in the common report's columns; those they lack are NULL."""
    rows = rows.withColumnsRenamed(renamed)
    columns = [
        (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
        for c, kind in REPORT_COLUMNS.items()
    ]
    return rows.select(F.lit(name).alias("report"), *columns)


def claims_reporting_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the cleaned claims tables with audits and quarantines; return all reports on them.

    Every step replaces its own output under ``out_dir``, so a rerun or a restart leaves what one
    run does.
    """
    out = out_dir or fresh_dir(spark, "claims_reporting_run")
    audits = {
        "key_spaces": claims.claims_key_spaces(spark, data_dir),
        "null_ids": claims.claims_null_ids(spark, data_dir),
        "duplicate_ids": claims.claims_duplicate_ids(spark, data_dir),
    }
    for name, found in audits.items():
        write_table(found, f"{out}/audits/{name}")
    stored = claims.clean_claims(spark, data_dir, f"{out}/claims_clean")
    members = claims.clean_demographics(spark, data_dir, f"{out}/demographics_clean")
    claims.clean_diagnoses(spark, data_dir, f"{out}/diagnoses_clean")
    payments = claims.clean_payments(spark, data_dir, f"{out}/payments_clean")
    publish_view(claims.enrich_claims(stored, members), "claims_demographics")
    reports = [
        as_report(
            claims.approved_by_service_in(stored), "approved_by_service",
            service_type="item", approved_amount="approved_total",
        ),
        as_report(claims.monthly_claims_in(stored), "monthly_claims", yr_mo="item"),
        as_report(claims.service_mix_in(stored), "service_mix", service_type="item"),
        as_report(claims.top_procedures_in(stored), "top_procedures", procedure_code="item"),
        as_report(claims.patient_pay_total_in(payments), "patient_pay_total"),
    ]
    return reduce(DataFrame.unionByName, reports)
