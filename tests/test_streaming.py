import datetime as dt
from decimal import Decimal

from conftest import write_tables
from ledgerline.plans.retail import validate_products
from ledgerline.sources.runs import current_runs
from ledgerline.streaming import keyed, loads, revenue

PRODUCTS = "product_id long, product_name string, category string, price decimal(10,2), cost decimal(10,2), current_inventory int, supplier_id long, created_at timestamp_ntz, updated_at timestamp_ntz"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, shipping_cost decimal(10,2), payment_method string, ingested_at timestamp_ntz"
ITEMS = "order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2), returned boolean, return_reason string"
D1, D2 = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 10)


def order(oid, when, status="completed", ingested=None):
    return (oid, 1, when, status, Decimal("0.00"), "card", ingested or when)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_revenue_stream_follows_late_lines_and_retracted_orders(spark, tmp_path):
    products = validate_products(spark.createDataFrame(
        [(7, "p", "c", Decimal("5.00"), None, 1, None, D1, None)], PRODUCTS)).accepted
    orders_dir, items_dir, out = tmp_path / "orders", tmp_path / "items", str(tmp_path / "out")
    orders_dir.mkdir()
    items_dir.mkdir()

    def run():
        return {(r.metric_date, r.product_id): (r.gross_revenue, r.total_units) for r in
                revenue.stream_daily_product_revenue(spark, str(orders_dir), str(items_dir), products,
                                                     out, max_files_per_trigger=1).collect()}

    # lines arrive before their orders
    land(spark, items_dir, [(1, 1, 7, 2, Decimal("5.00"), False, None),
                            (2, 2, 7, 1, Decimal("5.00"), None, None)], ITEMS)
    assert run() == {}
    land(spark, orders_dir, [order(1, D1), order(2, D2)], ORDERS)
    assert run() == {(D1.date(), 7): (Decimal("10.00"), 2), (D2.date(), 7): (Decimal("5.00"), 1)}
    # a differing copy of order 1 arrives later: the order is rejected and its day empties
    land(spark, orders_dir, [order(1, D1, status="shipped")], ORDERS)
    assert run() == {(D2.date(), 7): (Decimal("5.00"), 1)}


def test_order_stream_retracts_an_order_that_gains_a_differing_row(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    land(spark, landing, [order(1, D1), order(2, D2), order(2, D2)], ORDERS)
    first = loads.stream_load_orders(spark, str(landing), out, max_files_per_trigger=1)
    assert sorted(r.order_id for r in first.collect()) == [1, 2]
    land(spark, landing, [order(1, D1, status=" Completed ")], ORDERS)
    final = loads.stream_load_orders(spark, str(landing), out, max_files_per_trigger=1)
    assert sorted(r.order_id for r in final.collect()) == [2]
    quarantined = loads.rejected_orders(spark, out).where("order_id = 1").count()
    assert quarantined == 2


def test_late_batch_writes_only_its_own_keys(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    land(spark, landing, [order(n, D1) for n in range(1, 200)] + [(None, *order(1, D1)[1:])] * 2, ORDERS)
    loads.stream_load_orders(spark, str(landing), out)
    # a new order, a repeated row, and an unknown status for an order accepted before
    land(spark, landing, [order(500, D2), order(7, D1), order(8, D1, status="lost")], ORDERS)
    final = loads.stream_load_orders(spark, str(landing), out)
    assert {r.order_id for r in final.collect()} == {*range(1, 200), 500} - {8}
    first, late = current_runs(spark, f"{out}/table")
    written = spark.read.parquet(f"{out}/table/runs/run={late}").collect()
    assert {(r.order_id, r.accepted) for r in written} == {(500, True), (7, True), (8, False)}
    rejected = [(r.order_id, r.status) for r in loads.rejected_orders(spark, out).collect()]
    assert sorted(rejected, key=str) == [(8, "completed"), (8, "lost"), (None, "completed")]


def test_order_stream_reads_the_same_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "COMPACT_AT", 2)
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    for rows in ([order(1, D1), order(2, D1)], [order(2, D2)], [order(3, D2)]):
        land(spark, landing, rows, ORDERS)
        final = loads.stream_load_orders(spark, str(landing), out)
    assert len(current_runs(spark, f"{out}/table")) == 1
    assert sorted(r.order_id for r in final.collect()) == [1, 3]


def test_revenue_stream_follows_a_line_that_reappears_under_another_order(spark, tmp_path):
    products = validate_products(spark.createDataFrame(
        [(7, "p", "c", Decimal("5.00"), None, 1, None, D1, None)], PRODUCTS)).accepted
    orders_dir, items_dir, out = tmp_path / "orders", tmp_path / "items", str(tmp_path / "out")

    def run():
        sales = revenue.stream_daily_product_revenue(
            spark, str(orders_dir), str(items_dir), products, out)
        return {(r.metric_date, r.total_units) for r in sales.collect()}

    land(spark, orders_dir, [order(1, D1), order(2, D2)], ORDERS)
    land(spark, items_dir, [(1, 1, 7, 2, Decimal("5.00"), False, None),
                            (2, 2, 7, 1, Decimal("5.00"), False, None)], ITEMS)
    assert run() == {(D1.date(), 2), (D2.date(), 1)}
    land(spark, items_dir, [(1, 2, 7, 2, Decimal("5.00"), False, None)], ITEMS)
    assert run() == {(D2.date(), 1)}


def test_revenue_of_many_days_is_stored_in_few_files(spark, tmp_path):
    orders_dir, items_dir, out = tmp_path / "o", tmp_path / "i", tmp_path / "out"
    products = spark.createDataFrame([(7, "Lamp")], "product_id long, product_name string")
    days = [D1 + dt.timedelta(days=n) for n in range(40)]
    land(spark, orders_dir, [order(n, day) for n, day in enumerate(days)], ORDERS)
    land(spark, items_dir, [(n, n, 7, 1, Decimal("5.00"), False, None) for n in range(40)], ITEMS)
    sales = revenue.stream_daily_product_revenue(
        spark, str(orders_dir), str(items_dir), products, str(out))
    assert {r.metric_date for r in sales.collect()} == {day.date() for day in days}
    assert len(list((out / "table").rglob("*.parquet"))) < 30
