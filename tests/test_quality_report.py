import datetime as dt
from decimal import Decimal

from conftest import write_tables
from ledgerline.plans.quality_report import key_audit, load_quarantine_summary

T0 = dt.datetime(2024, 1, 1)
PRODUCTS = "product_id long, product_name string, category string, price decimal(10,2), cost decimal(10,2), current_inventory int, supplier_id long, created_at timestamp_ntz, updated_at timestamp_ntz"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, shipping_cost decimal(10,2), payment_method string, ingested_at timestamp_ntz"
ITEMS = "order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2), returned boolean, return_reason string"
CLAIMS = "patient_id string, claim_id string, service_date string, service_type string, procedure_code string, billed_amount string, claim_status string, approved_amount string"
DEMOS = "patient_id string, age string, gender string, state string, medicare_plan string"
DIAGS = "patient_id string, diagnosis_date string, diagnosis_code string, severity string"
PAYS = "claim_id string, payment_date string, payer string, patient_payment string"


def test_quarantine_summary_counts_each_broken_rule(spark, tmp_path):
    tables = {
        "products": ([(1, "a", "c", Decimal("1.00"), None, 1, None, T0, None),
                      (2, None, "c", Decimal("0.00"), None, 1, None, T0, None)], PRODUCTS),
        "shop_orders": ([(10, 1, T0, "completed", None, None, T0),
                         (11, 1, T0, "pending", None, None, T0),
                         (12, 1, T0, "completed", None, None, T0),
                         (12, 1, T0, "shipped", None, None, T0)], ORDERS),
        "order_items": ([(100, 10, 1, 1, Decimal("1.00"), False, None),
                         (101, 99, 1, 0, Decimal("1.00"), False, None),
                         (102, 10, 2, 1, Decimal("1.00"), False, None)], ITEMS),
        "claims_raw": ([("P1", " C1 ", "2024-01-01", "x", "1", "$5", "Approved", "5"),
                        ("P1", None, "2024-01-01", "x", "1", "$5", "Approved", "5")], CLAIMS),
        "demographics_raw": ([("P1", "300", "F", "CA", "Part A")], DEMOS),
        "diagnoses_raw": ([("", "2024-01-01", "A01.1", "mild")], DIAGS),
        "payments_raw": ([("C1", "2024-01-02", "x" * 30, "1.00")], PAYS),
    }
    d = write_tables(spark, tmp_path, tables)
    got = {(r.table_name, r.rule): r.rows for r in load_quarantine_summary(spark, d).collect()}
    assert got == {
        ("products", "product_name_not_null"): 1,
        ("products", "price_positive"): 1,
        ("shop_orders", "status_allowed"): 1,
        ("shop_orders", "order_id_unique"): 2,
        ("order_items", "quantity_positive"): 1,
        ("order_items", "order_exists"): 1,
        ("order_items", "product_exists"): 1,
        ("claims_raw", "claim_id_not_null"): 1,
        ("demographics_raw", "age_range"): 1,
        ("diagnoses_raw", "patient_id_not_null"): 1,
        ("payments_raw", "payer_length"): 1,
    }


def test_key_audit_counts_copies_versions_and_missing_parts(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.5), ("a", 1, 0.7), ("b", None, 1.0), ("c", 1, 1.0)]
    table = spark.createDataFrame(rows, "k string, n int, v double")
    got = key_audit(table, "t", ("k", "n")).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("t", ["a", "1"], 3, 2), ("t", ["b", None], 1, 1)
    ]
