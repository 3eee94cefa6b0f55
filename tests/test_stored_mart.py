import datetime as dt
from decimal import Decimal

import pytest

from conftest import write_tables
from ledgerline.plans import nightly, retail
from ledgerline.sources import runs
from test_retail import AS_OF, ITEMS, ORDERS, PRODUCTS, at, item, mart_tuples, order, product

SCHEMA = "metric_date date, product_id long, v int"
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_runs_keep_untouched_rows_and_reruns_change_nothing(spark, tmp_path):
    path, keys = str(tmp_path / "t"), ["metric_date", "product_id"]

    def put(rows, complete=False, publish=True):
        df = spark.createDataFrame([(*r, "accepted") for r in rows], SCHEMA + ", outcome string")
        run = runs.write_run(spark, df, path, ["metric_date"])
        if publish:
            runs.publish_run(spark, path, run, complete)

    def table():
        schema = spark.createDataFrame([], SCHEMA).schema
        return sorted(map(tuple, runs.read_runs(spark, path, schema, keys).collect()))

    assert table() == []
    put([(D1, 1, 10), (D1, 2, 20)])
    for _ in range(2):
        put([(D1, 1, 11), (D2, 1, 30)])
        assert table() == [(D1, 1, 11), (D1, 2, 20), (D2, 1, 30)]
    put([(D1, 1, 99)], publish=False)  # stopped before it was published
    put([])
    assert table() == [(D1, 1, 11), (D1, 2, 20), (D2, 1, 30)]
    put([(D2, 5, 1)], complete=True)
    assert table() == [(D2, 5, 1)]


@pytest.fixture
def shop(spark, tmp_path):
    """An old sale, a sale of last week, and a sale of the week before that arrives late."""
    late = list(order(3, at(12)))
    late[-1] = at(1)
    return write_tables(spark, tmp_path / "in", {
        "products": ([product(7, "10.00", 4)], PRODUCTS),
        "shop_orders": ([order(1, at(20)), order(2, at(3)), tuple(late)], ORDERS),
        "order_items": ([item(1, 1, 7, 1, "10.00"), item(2, 2, 7, 1, "20.00"), item(3, 3, 7, 1, "60.00")], ITEMS)})


def test_stopped_jobs_leave_the_mart_as_it_was(spark, shop, tmp_path, monkeypatch):
    path = str(tmp_path / "mart")
    old = mart_tuples(retail.rebuild_mart_history(spark, shop, path))
    more = write_tables(spark, tmp_path / "more", {
        "products": ([product(7, "10.00", 4)], PRODUCTS),
        "shop_orders": ([order(1, at(20)), order(9, at(1))], ORDERS),
        "order_items": ([item(1, 1, 7, 1, "10.00"), item(9, 9, 7, 1, "90.00")], ITEMS)})
    jobs = [lambda: retail.refresh_mart_week(spark, more, AS_OF, path),
            lambda: retail.refresh_mart_daily(spark, more, AS_OF, path),
            lambda: retail.rebuild_mart_history(spark, more, path)]

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(retail, "publish_run", stop)
        for job in jobs:
            with pytest.raises(KeyboardInterrupt):
                job()
            assert mart_tuples(retail.read_mart(spark, path)) == old
    for job in jobs[:2]:
        job()
        stored = mart_tuples(retail.read_mart(spark, path))
        assert len(stored) == len(old) + 1 and set(old) < set(stored)
    jobs[2]()
    assert [r[0] for r in mart_tuples(retail.read_mart(spark, path))] == [at(20).date(), at(1).date()]


def test_nightly_run_and_repair(spark, shop, tmp_path):
    out = str(tmp_path / "out")
    for _ in range(2):  # a rerun changes nothing
        rows = nightly.nightly_retail_run(spark, shop, AS_OF, out).orderBy("metric_date").collect()
        got = [(r.metric_date, r.gross_revenue, r.avg_7d_revenue) for r in rows]
        # the weekly refresh averages last week's sale alone
        assert got == [(at(20).date(), 10, 10), (at(3).date(), 20, 20)]
    repaired = nightly.repair_stored_mart(spark, shop, AS_OF, out).orderBy("metric_date").collect()
    assert [(r.metric_date, r.change, r.old_avg_7d_revenue, r.new_avg_7d_revenue) for r in repaired] == [
        (at(12).date(), "added", None, Decimal("35.00")),
        (at(3).date(), "changed", Decimal("20.00"), Decimal("30.00"))]
    assert nightly.repair_stored_mart(spark, shop, AS_OF, out).count() == 0
    stored = retail.product_dashboard(spark, shop, f"{out}/mart")
    assert sorted(map(tuple, stored.collect())) == sorted(
        map(tuple, retail.product_dashboard(spark, shop).collect()))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "order_items" not in plan and "shop_orders" not in plan


def test_mart_rows_and_quarantine_come_from_one_pass(spark, shop):
    tables = retail.accepted_retail(spark, shop)
    outcomes = retail.mart_outcomes(retail.mart_history_candidates(tables))
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1  # the rolling sums


def test_lines_are_checked_against_orders_that_are_already_loaded(spark, shop, tmp_path):
    loaded = retail.load_shop_orders(spark, shop, str(tmp_path / "orders"))
    one = loaded.orderBy("order_id").limit(1)
    lines = retail.load_order_items(spark, shop, str(tmp_path / "items"), orders=one)
    assert {r.order_id for r in lines.collect()} == {r.order_id for r in one.collect()}
