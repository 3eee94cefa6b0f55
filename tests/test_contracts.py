import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerline.operators.contracts import (
    TableContract,
    check_violations,
    conform_types,
    create_table,
    insert_rows,
    insert_select,
    not_null_violations,
    struct,
)
from ledgerline.plans.retail import MART_CONTRACT, PRODUCTS_CONTRACT

NOW = dt.datetime(2025, 1, 15)


def test_create_and_insert_with_defaults(spark, tmp_path):
    path = str(tmp_path / "products")
    assert create_table(spark, PRODUCTS_CONTRACT, path).count() == 0
    with pytest.raises(FileExistsError):
        create_table(spark, PRODUCTS_CONTRACT, path)
    insert_rows(spark, [{"product_id": 101, "product_name": "Laptop", "category": "Electronics",
                         "price": Decimal("999.99")}], PRODUCTS_CONTRACT, path, now=NOW)
    row = spark.read.parquet(path).collect()[0]
    assert (row.current_inventory, row.created_at, row.updated_at) == (0, NOW, None)


def test_insert_raises_before_writing_and_checks_stored_keys(spark, tmp_path):
    path = str(tmp_path / "products")
    create_table(spark, PRODUCTS_CONTRACT, path)
    good = {"product_id": 1, "product_name": "a", "category": "c", "price": Decimal("1.00")}
    insert_rows(spark, [good], PRODUCTS_CONTRACT, path, now=NOW)
    with pytest.raises(ValueError):
        insert_rows(spark, [dict(good, product_id=2, price=Decimal("0.00"))], PRODUCTS_CONTRACT, path, now=NOW)
    with pytest.raises(ValueError):
        insert_rows(spark, [good], PRODUCTS_CONTRACT, path, now=NOW)  # key already stored
    assert spark.read.parquet(path).count() == 1
    v = insert_rows(spark, [dict(good, product_id=3), dict(good, product_id=4, product_name=None)],
                    PRODUCTS_CONTRACT, path, now=NOW, on_violation="quarantine")
    assert sorted(r.product_id for r in spark.read.parquet(path).collect()) == [1, 3]
    assert [r.rules for r in spark.read.parquet(path + "_quarantine").collect()] == [["product_name_not_null"]]
    assert v.accepted.count() == 1


def test_insert_select_matches_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame([("c", "n", 5, Decimal("2.00"))], "category string, product_name string, product_id long, price decimal(10,2)")
    from ledgerline.operators.contracts import with_defaults
    insert_select(spark, with_defaults(df, PRODUCTS_CONTRACT, NOW), PRODUCTS_CONTRACT, path)
    r = spark.read.parquet(path).collect()[0]
    assert (r.product_id, r.product_name, r.category) == (5, "n", "c")


def test_audits_and_conform_types(spark):
    df = spark.createDataFrame([(1, None, "c", Decimal("0.00")), (2, "n", "c", None)],
                               "product_id long, product_name string, category string, price decimal(10,2)")
    assert [(r.product_id, r.rule) for r in not_null_violations(df, PRODUCTS_CONTRACT).collect()] == [
        (1, "product_name_not_null"), (2, "price_not_null")]
    assert [(r.product_id, r.rule) for r in check_violations(df, PRODUCTS_CONTRACT).collect()] == [
        (1, "price_positive")]
    mart = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, "12.345", "1.005", "0.12345", "9999.94"),
         (dt.date(2024, 1, 1), 2, "1", "1", "1", "9999.95")],
        "metric_date date, product_id long, gross_revenue string, avg_7d_revenue string, return_rate string, inventory_days string")
    rows = conform_types(mart, MART_CONTRACT).orderBy("product_id").collect()
    assert rows[0].gross_revenue == Decimal("12.35") and rows[0].inventory_days == Decimal("9999.9")
    assert rows[0].violations == [] and rows[1].violations == ["inventory_days_type"]


def test_insert_select_keeps_equal_rows_without_a_key(spark, tmp_path):
    contract = TableContract(name="notes", schema=struct(("note", T.StringType())))
    same = spark.createDataFrame([("a",), ("a",), ("a",)], "note string")
    insert_select(spark, same, contract, str(tmp_path / "notes"))
    assert spark.read.parquet(str(tmp_path / "notes")).count() == 3


def test_insert_select_quarantines_values_out_of_range(spark, tmp_path):
    contract = TableContract(name="sizes", schema=struct(("size", T.ShortType())))
    rows = spark.createDataFrame([(1,), (100_000,)], "size int")
    path = str(tmp_path / "sizes")
    insert_select(spark, rows, contract, path, on_violation="quarantine")
    assert [r.size for r in spark.read.parquet(path).collect()] == [1]
    assert spark.read.parquet(f"{path}_quarantine").count() == 1
