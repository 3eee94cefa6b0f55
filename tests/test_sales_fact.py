import datetime as dt
from decimal import Decimal

import pytest

from conftest import write_tables
from ledgerline.plans import retail, sales_fact, shop_tables
from ledgerline.sources import runs
from test_retail import AS_OF, ITEMS, ORDERS, PRODUCTS, at, item, mart_tuples, order, product


def arriving(oid, when, arrival, status="completed"):
    return (*order(oid, when, status)[:-1], arrival)


@pytest.fixture
def shop(spark, tmp_path):
    """Orders of several nights; order 3 is placed long before it arrives, order 5 arrives last."""
    return write_tables(spark, tmp_path / "in", {
        "products": ([product(7, "10.00", 4), product(8, "0.00", 4)], PRODUCTS),
        "shop_orders": ([
            order(1, at(20)), order(2, at(3)), arriving(3, at(12), at(1)),
            order(4, at(1), "shipped"), arriving(5, at(3), at(0)), order(2, at(3))], ORDERS),
        "order_items": ([
            item(1, 1, 7, 1, "10.00"), item(2, 2, 7, 2, "20.00"), item(3, 3, 7, 1, "60.00"),
            item(4, 4, 7, 1, "5.00"), item(5, 5, 7, 1, "1.00"), item(6, 3, 8, 1, "9.00"),
            item(7, 3, 7, 3, "1.50"), item(3, 3, 7, 1, "60.00")], ITEMS)})


def nights(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_night_adds_new_orders_to_their_days(spark, shop, tmp_path):
    path = str(tmp_path / "fact")
    first = nights(sales_fact.nightly_sales_fact(spark, shop, AS_OF, path))
    assert first == [
        (at(12).date(), 1, 2, Decimal("64.50"), 2), (at(1).date(), 1, 1, Decimal("5.00"), 1)]
    assert nights(sales_fact.nightly_sales_fact(spark, shop, AS_OF, path)) == first
    assert runs.read_runs(spark, path, retail.SALES_FACT_SCHEMA).count() == 5

    later = AS_OF + dt.timedelta(days=2)  # one night was left out
    assert nights(sales_fact.nightly_sales_fact(spark, shop, later, path)) == [
        (at(3).date(), 1, 1, Decimal("1.00"), 2)]
    # an earlier night's report still says what was stored then
    assert runs.compact_runs(spark, path, retail.SALES_FACT_SCHEMA, partition_by=["order_day"])
    assert nights(sales_fact.nightly_sales_fact(spark, shop, AS_OF, path)) == first
    with pytest.raises(ValueError):
        sales_fact.nightly_sales_fact(spark, shop, AS_OF - dt.timedelta(days=3), path)


def test_a_stopped_night_adds_nothing(spark, shop, tmp_path, monkeypatch):
    path = str(tmp_path / "fact")
    want = nights(sales_fact.nightly_sales_fact(spark, shop, AS_OF, str(tmp_path / "other")))
    publish = sales_fact.publish_run

    def stop(spark, path, run, label):
        if label == AS_OF.isoformat():
            raise InterruptedError
        publish(spark, path, run, label=label)

    monkeypatch.setattr(sales_fact, "publish_run", stop)
    with pytest.raises(InterruptedError):
        sales_fact.nightly_sales_fact(spark, shop, AS_OF, path)
    assert runs.read_runs(spark, path, retail.SALES_FACT_SCHEMA).count() == 2
    monkeypatch.setattr(sales_fact, "publish_run", publish)
    assert nights(sales_fact.nightly_sales_fact(spark, shop, AS_OF, path)) == want


def test_reports_read_recent_days_of_the_fact_table(spark, shop, tmp_path):
    path, end = str(tmp_path / "fact"), AS_OF + dt.timedelta(days=1)  # all orders have arrived
    sales_fact.update_sales_fact(spark, shop, end, path)
    for report in (retail.refresh_mart_week, retail.refresh_mart_daily,
                   retail.weekly_product_attention, retail.daily_order_counts):
        raw, stored = (report(spark, shop, AS_OF, fact_path=p).collect() for p in (None, path))
        assert sorted(map(tuple, raw)) == sorted(map(tuple, stored)), report.__name__
    week = retail.read_sales_fact(spark, path, AS_OF - dt.timedelta(days=8))
    assert {r.order_id for r in week.collect()} == {2, 4, 5}
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_day" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_compaction_leaves_rows_and_spares_readers_the_aggregation(spark, tmp_path):
    path, keys = str(tmp_path / "t"), ["metric_date", "product_id"]
    schema = spark.createDataFrame([], "metric_date date, product_id long, v int").schema
    for n in range(5):
        rows = [(at(n % 2).date(), n % 3, n, "accepted")]
        df = spark.createDataFrame(rows, "metric_date date, product_id long, v int, outcome string")
        runs.publish_run(spark, path, runs.write_run(spark, df, path, ["metric_date"]), label=str(n))

    def plan():
        return runs.read_runs(spark, path, schema, keys)._jdf.queryExecution().executedPlan().toString()

    before = nights(runs.read_runs(spark, path, schema, keys))
    assert "Aggregate" in plan()
    assert not runs.compact_runs(spark, path, schema, keys, ["metric_date"], at_least=6)
    assert runs.compact_runs(spark, path, schema, keys, ["metric_date"])
    assert nights(runs.read_runs(spark, path, schema, keys)) == before
    assert "Aggregate" not in plan()
    assert {r.label for r in runs.published_runs(spark, path)} == {*"01234", None}


def test_shop_tables_join_without_a_shuffle_and_fill_in_defaults(spark, shop, tmp_path):
    for _ in range(2):  # the second setup starts from empty tables
        stored = shop_tables.create_shop_tables(spark, shop, database="test_shop", out_dir=str(tmp_path))
    assert [(r.product_id, r.current_inventory, r.created_at, r.supplier_id) for r in stored.collect()] == [
        (7, 4, shop_tables.DEFAULT_NOW, None)]
    assert spark.table("test_shop.product_performance_daily").schema == retail.MART_SCHEMA
    tables = shop_tables.shop_tables(spark, "test_shop")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = retail.completed_lines(tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    raw = retail.daily_product_sales(spark, shop)
    assert nights(retail.daily_sales_frame(tables)) == nights(raw)
    spark.sql("INSERT INTO test_shop.products (product_id) VALUES (9)")
    spark.sql("INSERT INTO test_shop.orders (order_id) VALUES (9)")
    spark.sql("INSERT INTO test_shop.order_items (order_id) VALUES (9)")
    one = spark.sql(
        "SELECT current_inventory, shipping_cost, returned FROM test_shop.products p"
        " JOIN test_shop.orders o ON o.order_id = p.product_id"
        " JOIN test_shop.order_items i ON i.order_id = p.product_id WHERE p.product_id = 9")
    assert [tuple(r) for r in one.collect()] == [(0, Decimal("0.00"), False)]


def test_an_order_counts_until_a_differing_version_arrives(spark):
    rows = [
        order(1, at(5)), order(1, at(5)), order(2, at(5)), arriving(2, at(5), at(2), "shipped"),
        order(3, at(5)), order(3, at(5), "shipped"), order(4, at(5), "lost"), arriving(5, at(5), at(0))]
    found = retail.order_visibility(spark.createDataFrame(rows, ORDERS), AS_OF)
    assert {r.order_id: r.until for r in found.collect() if r.until != r.ingested_at} == {1: None, 2: at(2)}


def test_replayed_mart_resumes(spark, shop, tmp_path):
    days = AS_OF - dt.timedelta(days=2), AS_OF
    path = str(tmp_path / "mart")
    got = mart_tuples(retail.replay_weekly_refresh(spark, shop, *days, path))
    assert mart_tuples(retail.replay_weekly_refresh(spark, shop, *days, path)) == got
    assert [r.label for r in runs.published_runs(spark, path)] == [
        f"replay of {(days[0] + dt.timedelta(days=n)).isoformat()}" for n in range(3)]
