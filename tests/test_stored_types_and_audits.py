import datetime as dt
from decimal import Decimal

import pytest

from conftest import write_tables
from ledgerline.plans import claims, claims_run, quality_report, retail
from ledgerline.sources import runs, sinks
from test_quality_report import CLAIMS, DEMOS, DIAGS, PAYS
from test_retail import ITEMS, ORDERS, PRODUCTS, at, item, order, product


@pytest.fixture
def claims_dir(spark, tmp_path):
    """Invented members and claims, some of them breaking the tables' rules."""
    return write_tables(spark, tmp_path / "in", {
        "claims_raw": ([
            ("P1", " C1", "2024-01-05", "lab", "10001", "$5", "Approved", "4"),
            ("P2", "C2", "2024-01-06", "Lab", "10001", "7", "denied", "1"),
            ("P2", "C3", "n/a", "x-ray", None, "7", "APPROVED", "2.50"),
            ("P2", None, "2024-01-06", "lab", "10001", "7", "denied", "1")], CLAIMS),
        "demographics_raw": ([
            ("P1", "67 yrs", "F", "CA", None), ("P2", "9" * 25, "F", "CA", None),
            ("P3", "0300", "F", "CA", None)], DEMOS),
        "diagnoses_raw": ([("P1", "2024-01-01", "A01.1", "mild")], DIAGS),
        "payments_raw": ([("C1", "2024-01-02", "x", "1.25"), ("C9", None, "x", "2")], PAYS)})


def test_stored_table_has_its_declared_types(spark, claims_dir, tmp_path):
    out = str(tmp_path / "out")
    accepted = claims.clean_demographics(spark, claims_dir, out)
    stored = spark.read.parquet(f"{out}/outcome=accepted").drop("rejected")
    assert stored.schema == accepted.schema == claims.DEMOGRAPHICS_CLEAN_CONTRACT.schema
    assert [r.age for r in stored.collect()] == [67]
    rejected = sinks.read_outcome(spark, out, sinks.QUARANTINED).collect()
    assert {(r.patient_id, *r.rules) for r in rejected} == {("P2", "age_range"), ("P3", "age_range")}


def test_ages_of_any_length_are_reported_whole(spark, claims_dir):
    found = claims.demographics_type_violations(spark, claims_dir).collect()
    assert {tuple(r) for r in found} == {("P2", "age_range", "9" * 25), ("P3", "age_range", "300")}


def test_claims_run_reports_from_its_stored_tables(spark, claims_dir, tmp_path):
    out, total = str(tmp_path / "out"), Decimal("3.25")
    for _ in range(2):  # a rerun leaves the same tables
        found = claims_run.claims_reporting_run(spark, claims_dir, out)
    assert {tuple(r) for r in found.collect()} == {
        ("approved_by_service", "lab", None, None, Decimal("4.00"), None),
        ("approved_by_service", "x-ray", None, None, Decimal("2.50"), None),
        ("monthly_claims", "2024-01", 2, None, None, None), ("monthly_claims", None, 1, None, None, None),
        ("service_mix", "Lab", 2, None, None, None), ("service_mix", "x-ray", 1, None, None, None),
        ("top_procedures", "10001", 2, Decimal("12.00"), Decimal("5.00"), None),
        ("top_procedures", None, 1, Decimal("7.00"), Decimal("2.50"), None),
        ("patient_pay_total", None, None, None, None, total)}
    assert spark.table("claims_demographics").count() == 3
    assert spark.read.parquet(f"{out}/audits/null_ids").first()[0] == 1


def test_mart_audits(spark, tmp_path):
    data = write_tables(spark, tmp_path / "in", {
        "products": ([product(1, "1.00", 1), product(2, "0.00", 1)], PRODUCTS),
        "shop_orders": ([order(1, at(2)), order(2, at(2), "shipped")], ORDERS),
        "order_items": ([
            item(1, 1, 1, 1, "1.00"), item(2, 1, 2, 2, "1.50"), item(3, 1, 9, 1, "4.00"),
            item(4, 1, 9, 1, "4.00"), item(5, 2, 9, 1, "4.00"), item(6, 1, 9, 0, "4.00")], ITEMS),
        "price_bars": ([], "ticker string, date date"),
        "race_results": ([], "series string, season int, round int, session string, driver string"),
        "race_laps": ([], "series string, season int, round int, session string, driver string, lap_number int")})
    day = at(2).date()
    orphans = {(2, day, "rejected", Decimal("3.00"), 2), (9, day, "unknown", Decimal("8.00"), 2)}
    assert {tuple(r) for r in quality_report.mart_product_orphans(spark, data).collect()} == orphans
    assert quality_report.composite_key_violations(spark, data).count() == 0

    path = str(tmp_path / "mart")
    row = (day, 77, Decimal("5.00"), Decimal("5.00"), None, None)
    mart = spark.createDataFrame([row, row], retail.MART_SCHEMA).selectExpr("*", "'accepted' AS outcome")
    runs.publish_run(spark, path, runs.write_run(spark, mart, path, ["metric_date"]))
    found = quality_report.composite_key_violations(spark, data, path).collect()
    assert [tuple(r) for r in found] == [("product_performance_daily", [day.isoformat(), "77"], 2, 1)]
    found = quality_report.mart_product_orphans(spark, data, path).distinct().collect()
    assert {tuple(r) for r in found} == orphans | {(77, day, "unknown", Decimal("5.00"), None)}
