"""Healthcare claims: key audits, cleaning of raw text tables, reports and enrichment.

The four staging tables (claims, member demographics, diagnoses, payments) arrive as
text. Cleaning is one projection of built-in expressions per table; validation then
splits accepted rows from a quarantine that names the rules each row breaks. Reports
read only accepted rows. Cleaners never drop rows silently: every raw row ends up
either accepted or in the quarantine (exact repeats of a keyed table count once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cleaning import blank_to_null, clean_digits, clean_money, digits_text, parse_datetime
from ledgerline.functions.flags import age_band, approval_flags
from ledgerline.operators.contracts import TableContract, struct
from ledgerline.operators.quality import (
    Validation,
    duplicate_keys,
    keys_with_spaces,
    null_key_count,
    validate,
)
from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import publish_view, write_outcomes
from ledgerline.sources.tables import as_text, read_table

CLAIM_RAW_COLUMNS = [
    "patient_id", "claim_id", "service_date", "service_type", "procedure_code",
    "billed_amount", "claim_status", "approved_amount",
]
CLAIM_COLUMNS = [
    "claim_id", "patient_id", "service_date_ts", "service_date", "service_type",
    "procedure_code", "billed_amount", "claim_status", "approved_amount",
]
DEMOGRAPHIC_COLUMNS = ["patient_id", "age", "gender", "state", "medicare_plan"]
DIAGNOSIS_COLUMNS = ["patient_id", "diagnosis_date_ts", "diagnosis_date", "diagnosis_code", "severity"]
PAYMENT_COLUMNS = ["claim_id", "payment_date_ts", "payment_date", "payer", "patient_payment"]

CLAIM_LIMITS = {
    "claim_id": 64, "patient_id": 64, "service_type": 100, "procedure_code": 32,
    "claim_status": 50,
}
DEMOGRAPHIC_LIMITS = {"patient_id": 64, "gender": 6, "state": 3, "medicare_plan": 10}
DIAGNOSIS_LIMITS = {"patient_id": 64, "diagnosis_code": 20, "severity": 20}
PAYMENT_LIMITS = {"claim_id": 64, "payer": 25}
MAX_AGE = 255

CLAIMS_CLEAN_CONTRACT = TableContract(
    name="claims_clean",
    schema=struct(
        ("claim_id", T.StringType()), ("patient_id", T.StringType()),
        ("service_date_ts", T.TimestampNTZType()), ("service_date", T.DateType()),
        ("service_type", T.StringType()), ("procedure_code", T.StringType()),
        ("billed_amount", T.DecimalType(18, 2)), ("claim_status", T.StringType()),
        ("approved_amount", T.DecimalType(18, 2)),
    ),
    required=("claim_id", "patient_id"),
    max_lengths=CLAIM_LIMITS,
    key=("claim_id",),
)
DEMOGRAPHICS_CLEAN_CONTRACT = TableContract(
    name="demographics_clean",
    schema=struct(
        ("patient_id", T.StringType()), ("age", T.ShortType()), ("gender", T.StringType()),
        ("state", T.StringType()), ("medicare_plan", T.StringType()),
    ),
    required=("patient_id",),
    max_lengths=DEMOGRAPHIC_LIMITS,
    checks=(("age_range", f"age <= {MAX_AGE}"),),
    key=("patient_id",),
)
DIAGNOSES_CLEAN_CONTRACT = TableContract(
    name="diagnoses_clean",
    schema=struct(
        ("patient_id", T.StringType()), ("diagnosis_date_ts", T.TimestampNTZType()),
        ("diagnosis_date", T.DateType()), ("diagnosis_code", T.StringType()),
        ("severity", T.StringType()),
    ),
    required=("patient_id",),
    max_lengths=DIAGNOSIS_LIMITS,
)
PAYMENTS_CLEAN_CONTRACT = TableContract(
    name="payments_clean",
    schema=struct(
        ("claim_id", T.StringType()), ("payment_date_ts", T.TimestampNTZType()),
        ("payment_date", T.DateType()), ("payer", T.StringType()),
        ("patient_payment", T.DecimalType(18, 2)),
    ),
    required=("claim_id",),
    max_lengths=PAYMENT_LIMITS,
)


def read_staging(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw staging table with every column as text and lower-case column names."""
    return as_text(read_table(spark, data_dir, name))


def _col_or_null(df: DataFrame, name: str) -> str:
    return name if name in df.columns else "CAST(NULL AS STRING)"


# --- cleaning projections ----------------------------------------------------------


def clean_claims_frame(raw: DataFrame) -> DataFrame:
    """Typed claims: trimmed text, parsed service time and date, money as decimal(18,2)."""
    ts = parse_datetime("service_date")
    return raw.select(
        blank_to_null("claim_id").alias("claim_id"),
        blank_to_null("patient_id").alias("patient_id"),
        ts.alias("service_date_ts"),
        F.to_date(ts).alias("service_date"),
        blank_to_null("service_type").alias("service_type"),
        blank_to_null("procedure_code").alias("procedure_code"),
        clean_money("billed_amount").alias("billed_amount"),
        blank_to_null("claim_status").alias("claim_status"),
        clean_money("approved_amount").alias("approved_amount"),
    )


def clean_demographics_frame(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed member rows; age keeps only its digits (so '-5' is 5 and '45.5' is 455).

    ``more`` are further columns computed from the raw ones.
    """
    return raw.select(
        blank_to_null("patient_id").alias("patient_id"),
        clean_digits("age").alias("age"),
        blank_to_null("gender").alias("gender"),
        blank_to_null("state").alias("state"),
        blank_to_null("medicare_plan").alias("medicare_plan"),
        *more,
    )


def clean_diagnoses_frame(raw: DataFrame) -> DataFrame:
    ts = parse_datetime("diagnosis_date")
    return raw.select(
        blank_to_null("patient_id").alias("patient_id"),
        ts.alias("diagnosis_date_ts"),
        F.to_date(ts).alias("diagnosis_date"),
        blank_to_null("diagnosis_code").alias("diagnosis_code"),
        blank_to_null("severity").alias("severity"),
    )


def clean_payments_frame(raw: DataFrame) -> DataFrame:
    """Typed payments; ``patient_payment`` is NULL when the input lacks that column."""
    ts = parse_datetime("payment_date")
    return raw.select(
        blank_to_null("claim_id").alias("claim_id"),
        ts.alias("payment_date_ts"),
        F.to_date(ts).alias("payment_date"),
        blank_to_null("payer").alias("payer"),
        clean_money(_col_or_null(raw, "patient_payment")).alias("patient_payment"),
    )


# --- validation --------------------------------------------------------------------


def validate_claims(raw: DataFrame) -> Validation:
    """Claims contract: both ids present, length limits, one cleaned version per claim."""
    c = CLAIMS_CLEAN_CONTRACT
    return validate(clean_claims_frame(raw), c.rules(), key=c.key)


def validate_demographics(raw: DataFrame) -> Validation:
    """Member contract: patient id present, age 0-255, length limits, one version per id."""
    c = DEMOGRAPHICS_CLEAN_CONTRACT
    v = validate(clean_demographics_frame(raw), c.rules(), key=c.key)
    return Validation(v.accepted.withColumn("age", F.col("age").cast("smallint")), v.rejected)


def validate_diagnoses(raw: DataFrame) -> Validation:
    """Diagnoses have no key: repeats stay, rows without a patient are quarantined."""
    return validate(clean_diagnoses_frame(raw), DIAGNOSES_CLEAN_CONTRACT.rules(), dedupe=False)


def validate_payments(raw: DataFrame) -> Validation:
    """Payments have no key; payments of unknown claims are kept."""
    return validate(clean_payments_frame(raw), PAYMENTS_CLEAN_CONTRACT.rules(), dedupe=False)


def accepted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_claims(read_staging(spark, data_dir, "claims_raw")).accepted


def accepted_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_demographics(read_staging(spark, data_dir, "demographics_raw")).accepted


def accepted_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_diagnoses(read_staging(spark, data_dir, "diagnoses_raw")).accepted


def accepted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_payments(read_staging(spark, data_dir, "payments_raw")).accepted


def _write(spark: SparkSession, v: Validation, out: str) -> DataFrame:
    """Accepted table and quarantine in one job (``outcome=accepted|quarantined``)."""
    return write_outcomes(spark, v.accepted, v.rejected, out)


def clean_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw claims, write ``claims_clean`` and quarantine rows that fail."""
    out = out_dir or fresh_dir(spark, "claims_clean")
    return _write(spark, validate_claims(read_staging(spark, data_dir, "claims_raw")), out)


def clean_demographics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean member demographics, write ``demographics_clean`` and quarantine failures."""
    out = out_dir or fresh_dir(spark, "demographics_clean")
    raw = read_staging(spark, data_dir, "demographics_raw")
    return _write(spark, validate_demographics(raw), out)


def clean_diagnoses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean diagnoses, write ``diagnoses_clean`` and quarantine rows without a patient."""
    out = out_dir or fresh_dir(spark, "diagnoses_clean")
    return _write(spark, validate_diagnoses(read_staging(spark, data_dir, "diagnoses_raw")), out)


def clean_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean payments, including patient payment amounts, and write ``payments_clean``."""
    out = out_dir or fresh_dir(spark, "payments_clean")
    return _write(spark, validate_payments(read_staging(spark, data_dir, "payments_raw")), out)


# --- audits -------------------------------------------------------------------------


def claims_key_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows whose claim or patient id contains a space anywhere."""
    raw = read_staging(spark, data_dir, "claims_raw").select(CLAIM_RAW_COLUMNS)
    return keys_with_spaces(raw, ["claim_id", "patient_id"])


def claims_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of raw claim rows with a NULL claim id (blanks are not NULL)."""
    return null_key_count(read_staging(spark, data_dir, "claims_raw"), "claim_id", "null_claim_ids")


def claims_duplicate_ids(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """The most repeated raw claim ids, exactly as stored, with their row counts."""
    return duplicate_keys(read_staging(spark, data_dir, "claims_raw"), "claim_id", limit)


def demographics_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned member rows whose age or text lengths break the declared types."""
    raw = read_staging(spark, data_dir, "demographics_raw")
    cleaned = clean_demographics_frame(raw, digits_text("age").alias("age_digits")).distinct()
    checks = [("age_range", F.col("age") > MAX_AGE, F.col("age_digits"))] + [
        (f"{name}_length", F.length(F.col(col)) > n, F.col(col))
        for name, col, n in [
            ("gender", "gender", 6),
            ("state", "state", 3),
            ("plan", "medicare_plan", 10),
            ("patient_id", "patient_id", 64),
        ]
    ]
    found = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), val.alias("value")))
                for rule, cond, val in checks
            ]
        )
    )
    return cleaned.select("patient_id", F.explode(found).alias("v")).select(
        "patient_id", "v.rule", "v.value"
    )


def claims_without_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, clean claims whose patient has no accepted demographic record."""
    claims = accepted_claims(spark, data_dir)
    members = accepted_demographics(spark, data_dir).select("patient_id")
    return (
        claims.join(members, "patient_id", "left_anti")
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("billed_amount").cast("decimal(28,2)").alias("billed_total"),
        )
    )


def payments_without_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim id, cleaned payments that point to no accepted claim."""
    payments = accepted_payments(spark, data_dir)
    claims = accepted_claims(spark, data_dir).select("claim_id")
    return (
        payments.join(claims, "claim_id", "left_anti")
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("patient_payment").cast("decimal(28,2)").alias("paid_total"),
            F.min("payment_date").alias("first_payment_date"),
        )
    )


# --- reports ------------------------------------------------------------------------


def _case_insensitive_group(col: str) -> list[Column]:
    """Group on the lower-cased value; show the smallest spelling (code point order)."""
    return [F.lower(F.col(col)).alias("_group")]


def approved_by_service_in(claims: DataFrame) -> DataFrame:
    """Approved amount per service type (ignoring case) for approved claims, largest first."""
    claims = claims.where(F.lower(F.col("claim_status")) == "approved")
    return (
        claims.groupBy(*_case_insensitive_group("service_type"))
        .agg(
            F.min("service_type").alias("service_type"),
            F.sum("approved_amount").cast("decimal(28,2)").alias("approved_amount"),
        )
        .select("service_type", "approved_amount")
        .orderBy(F.col("approved_amount").desc())
    )


def approved_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved amount per service type (ignoring case) for approved claims, largest first."""
    return approved_by_service_in(accepted_claims(spark, data_dir))


def monthly_claims_in(claims: DataFrame) -> DataFrame:
    """Claim counts per service month (yyyy-MM), ascending with the NULL month first."""
    return (
        claims.groupBy(F.date_format("service_date", "yyyy-MM").alias("yr_mo"))
        .agg(F.count(F.lit(1)).alias("claims"))
        .orderBy(F.col("yr_mo").asc_nulls_first())
    )


def monthly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts per service month (yyyy-MM), ascending with the NULL month first."""
    return monthly_claims_in(accepted_claims(spark, data_dir))


def service_mix_in(claims: DataFrame) -> DataFrame:
    """Claim counts per service type (ignoring case), largest first."""
    return (
        claims.groupBy(*_case_insensitive_group("service_type"))
        .agg(F.min("service_type").alias("service_type"), F.count(F.lit(1)).alias("claims"))
        .select("service_type", "claims")
        .orderBy(F.col("claims").desc())
    )


def service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim counts per service type (ignoring case), largest first."""
    return service_mix_in(accepted_claims(spark, data_dir))


def top_procedures_in(claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` procedures with the largest approved totals, over all statuses."""
    return (
        claims.groupBy("procedure_code")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("billed_amount").cast("decimal(28,2)").alias("billed_total"),
            F.sum("approved_amount").cast("decimal(28,2)").alias("approved_total"),
        )
        .orderBy(F.col("approved_total").desc_nulls_last(), F.col("procedure_code").asc_nulls_first())
        .limit(k)
    )


def top_procedures(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` procedures with the largest approved totals, over all statuses."""
    return top_procedures_in(accepted_claims(spark, data_dir), k)


def patient_pay_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the total members paid themselves over all cleaned payments."""
    return patient_pay_total_in(accepted_payments(spark, data_dir))


def patient_pay_total_in(payments: DataFrame) -> DataFrame:
    """One row: the total members paid themselves."""
    return payments.agg(F.sum("patient_payment").cast("decimal(28,2)").alias("patient_pay_total"))


def enrich_claims(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Each claim with its member's demographics (NULL when unmatched), age band and flags."""
    approved, denied = approval_flags("approved_amount", "claim_status")
    return claims.join(members, "patient_id", "left").select(
        "claim_id", "patient_id", "service_date", "service_type", "procedure_code",
        "billed_amount", "approved_amount", "claim_status", "age",
        age_band("age").alias("age_band"), "gender", "state", "medicare_plan",
        approved.alias("is_approved"), denied.alias("is_denied"),
    )


def claims_demographics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_claims(accepted_claims(spark, data_dir), accepted_demographics(spark, data_dir))


def claims_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched claims view, published as ``claims_demographics`` for BI users."""
    return publish_view(claims_demographics_frame(spark, data_dir), "claims_demographics")


def claims_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim, billed and approved amounts against what the member has paid.

    Payments are aggregated per claim before the join, so a claim with very many
    payments is reduced map-side and the join sees one row per claim on each side.
    """
    claims = accepted_claims(spark, data_dir)
    paid = accepted_payments(spark, data_dir).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("patient_payment").cast("decimal(28,2)").alias("paid_total"),
        F.max("payment_date").alias("last_payment_date"),
    )
    joined = claims.join(paid, "claim_id", "left")
    outstanding = (
        F.col("approved_amount") - F.coalesce(F.col("paid_total"), F.lit(0).cast("decimal(28,2)"))
    ).cast("decimal(29,2)")
    return joined.select(
        "claim_id", "billed_amount", "approved_amount",
        F.coalesce(F.col("payments"), F.lit(0).cast("long")).alias("payments"),
        "paid_total", "last_payment_date",
        F.when(F.col("approved_amount").isNotNull(), outstanding).alias("outstanding"),
    )


def patient_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: claims, billed and approved totals, denials, service span, band and state."""
    enriched = claims_demographics_frame(spark, data_dir)
    return enriched.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").cast("decimal(28,2)").alias("billed_total"),
        F.sum("approved_amount").cast("decimal(28,2)").alias("approved_total"),
        F.sum("is_denied").cast("long").alias("denied_claims"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.any_value("age_band").alias("age_band"),
        F.any_value("state").alias("state"),
    )


def approval_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval and denial counts and approval rate per age band and plan."""
    enriched = claims_demographics_frame(spark, data_dir)
    return enriched.groupBy("age_band", "medicare_plan").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("is_approved").cast("long").alias("approved"),
        F.sum("is_denied").cast("long").alias("denied"),
        (F.sum("is_approved") / F.count(F.lit(1))).cast("double").alias("approval_rate"),
    )


def denial_rate_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, denials and denial rate per procedure code."""
    enriched = claims_demographics_frame(spark, data_dir)
    return enriched.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("is_denied").cast("long").alias("denied"),
        (F.sum("is_denied") / F.count(F.lit(1))).cast("double").alias("denial_rate"),
    )


def diagnosis_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses and distinct patients per member state and lower-cased severity."""
    diagnoses = accepted_diagnoses(spark, data_dir)
    states = accepted_demographics(spark, data_dir).select("patient_id", "state")
    return (
        diagnoses.join(states, "patient_id", "left")
        .groupBy("state", F.lower(F.col("severity")).alias("severity"))
        .agg(
            F.count(F.lit(1)).alias("diagnoses"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def approx_claim_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 90th percentile billed amount per service type.

    ``percentile_approx`` keeps a bounded summary per group and returns values that
    occur in the data, with rank error at most ``amounts / accuracy``.
    """
    claims = accepted_claims(spark, data_dir).where(F.col("billed_amount").isNotNull())
    q = F.percentile_approx("billed_amount", [0.5, 0.9], accuracy)
    return (
        claims.groupBy(*_case_insensitive_group("service_type"))
        .agg(
            F.min("service_type").alias("service_type"),
            F.count(F.lit(1)).alias("amounts"),
            q.alias("q"),
        )
        .select(
            "service_type", "amounts",
            F.col("q")[0].cast("decimal(18,2)").alias("p50_billed"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90_billed"),
        )
    )


def claims_cost_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each diagnosis costs: claims go to the patient's latest diagnosis at their service.

    Claims and diagnoses are first reduced to one row per patient and day, so the window
    that carries a diagnosis forward never holds more than a patient's days. Claims without
    an earlier diagnosis or without a date count under a NULL code.
    """
    days = accepted_claims(spark, data_dir).groupBy("patient_id", F.col("service_date").alias("day")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("billed_amount").alias("billed"),
        F.sum("approved_amount").alias("approved"),
    )
    diagnoses = (
        validate_diagnoses(read_staging(spark, data_dir, "diagnoses_raw")).accepted
        .where(F.col("diagnosis_code").isNotNull() & F.col("diagnosis_date").isNotNull())
        .groupBy("patient_id", F.col("diagnosis_date").alias("day"))
        .agg(F.min("diagnosis_code").alias("code"))
    )
    # on the same day the diagnosis comes before the claims
    so_far = Window.partitionBy("patient_id").orderBy("day", F.col("claims").asc_nulls_first())
    latest = F.last("code", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.unionByName(diagnoses, allowMissingColumns=True)
        .withColumn("diagnosis_code", latest)
        .where(F.col("claims").isNotNull())
        .groupBy("diagnosis_code")
        .agg(
            F.sum("claims").alias("claims"),
            F.count_distinct("patient_id").alias("patients"),
            F.sum("billed").cast("decimal(28,2)").alias("billed_total"),
            F.sum("approved").cast("decimal(28,2)").alias("approved_total"),
        )
    )
