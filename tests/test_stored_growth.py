"""Growth continued run by run equals growth over the whole stored mart."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import write_tables
from ledgerline.operators.windows import growth
from ledgerline.plans import nightly, retail, stored_growth
from ledgerline.sources import runs
from test_retail import AS_OF, ITEMS, ORDERS, PRODUCTS, at, item, order, product

FIRST = dt.date(2023, 1, 1)


def put_mart_run(spark, path, days, complete=False):
    """A run of the mart with made-up revenues for (product, day number) pairs."""
    rows = [(FIRST + dt.timedelta(days=day), p, Decimal(random.randrange(0, 5))) for p, day in days]
    df = spark.createDataFrame(rows, "metric_date date, product_id long, gross_revenue decimal(12,2)")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in retail.MART_SCHEMA if f.name not in df.columns]
    df = df.select("*", *others, F.lit("accepted").alias("outcome"))
    runs.publish_run(spark, path, runs.write_run(spark, df, path, ["metric_date"]), complete)


def by_windows(spark, mart_path):
    w = Window.partitionBy("product_id").orderBy("metric_date")
    revenue = F.col("gross_revenue")
    changes = [growth(revenue, w, offset).alias(name) for name, offset in stored_growth.OFFSETS.items()]
    rows = retail.read_mart(spark, mart_path).select("metric_date", "product_id", "gross_revenue", *changes)
    return {(r.metric_date, r.product_id): tuple(r) for r in rows.collect()}


def test_updates_equal_windows_over_the_whole_mart(spark, tmp_path, monkeypatch):
    random.seed(4)
    mart, path = str(tmp_path / "mart"), str(tmp_path / "growth")
    history = [(p, day) for p in (1, 2) for day in range(500) if p == 1 or day % 3]
    put_mart_run(spark, mart, [*history, (3, 490)], complete=True)
    want = by_windows(spark, mart)
    assert {(r[0], r[1]): tuple(r) for r in stored_growth.update_growth(spark, mart, path).collect()} == want

    def no_history(*args):
        raise AssertionError("the whole mart was read")

    nights = [
        [(1, 500), (1, 499), (2, 500)],
        [(p, day) for p in (1, 2, 3, 4) for day in range(495, 503)],  # a new product, filled gaps
        [],
    ]
    for night in nights:
        put_mart_run(spark, mart, night)
        want = by_windows(spark, mart)
        with monkeypatch.context() as patched:
            patched.setattr(stored_growth, "read_mart", no_history)
            got = stored_growth.update_growth(spark, mart, path).collect()
        first = {p: min(d for q, d in night if q == p) for p, _ in night}
        since = {k for k in want if k[1] in first and k[0] >= FIRST + dt.timedelta(days=first[k[1]])}
        assert {(r[0], r[1]): tuple(r) for r in got} == {k: want[k] for k in since}
    # a change further back than the kept rows allow
    put_mart_run(spark, mart, [(1, 300)])
    with monkeypatch.context() as patched:
        patched.setattr(stored_growth, "read_mart", no_history)
        with pytest.raises(AssertionError):
            stored_growth.update_growth(spark, mart, path)
    got = stored_growth.update_growth(spark, mart, path).collect()
    assert {(r[0], r[1]): tuple(r) for r in got} == by_windows(spark, mart)
    again = stored_growth.update_growth(spark, mart, path).collect()  # no new runs
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_later_version_of_an_order_does_not_change_an_earlier_night(spark, tmp_path):
    conflicting = list(order(2, at(3)))
    conflicting[1], conflicting[-1] = 99, AS_OF_MIDNIGHT + dt.timedelta(hours=1)
    data = write_tables(spark, tmp_path / "in", {
        "products": ([product(7, "10.00", 4)], PRODUCTS),
        "shop_orders": ([order(1, at(4)), order(2, at(3)), tuple(conflicting)], ORDERS),
        "order_items": ([item(1, 1, 7, 1, "10.00"), item(2, 2, 7, 1, "20.00")], ITEMS)})
    rows = nightly.nightly_growth(spark, data, AS_OF, str(tmp_path / "out")).orderBy("metric_date").collect()
    assert [(r.metric_date, r.gross_revenue, r.dod_growth) for r in rows] == [
        (at(4).date(), 10, None), (at(3).date(), 20, 1.0)]


AS_OF_MIDNIGHT = dt.datetime.combine(AS_OF, dt.time())
