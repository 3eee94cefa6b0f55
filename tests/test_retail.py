import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import write_tables
from ledgerline.operators.windows import growth
from ledgerline.plans import retail

AS_OF = dt.date(2024, 6, 10)
PRODUCTS = "product_id long, product_name string, category string, price decimal(10,2), cost decimal(10,2), current_inventory int, supplier_id long, created_at timestamp_ntz, updated_at timestamp_ntz"
ORDERS = "order_id long, customer_id long, order_date timestamp_ntz, status string, shipping_cost decimal(10,2), payment_method string, ingested_at timestamp_ntz"
ITEMS = "order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2), returned boolean, return_reason string"
CREATED = dt.datetime(2024, 1, 1)


def product(pid, price, stock, name=None):
    return (pid, name or f"product {pid}", "cat", Decimal(price), None, stock, None, CREATED, None)


def at(days_before, hour=12, minute=0):
    d = AS_OF - dt.timedelta(days=days_before)
    return dt.datetime(d.year, d.month, d.day, hour, minute)


def order(oid, when, status="completed"):
    return (oid, 1, when, status, Decimal("0.00"), "card", when + dt.timedelta(minutes=5))


def item(iid, oid, pid, qty, price, returned=False):
    return (iid, oid, pid, qty, Decimal(price), returned, None)


@pytest.fixture
def two_sales_dir(spark, tmp_path):
    """One product with much stock and one that came back, each sold once in the last week."""
    return write_tables(spark, tmp_path, {
        "products": ([product(31, "12.50", 120), product(32, "8.00", 40)], PRODUCTS),
        "shop_orders": ([order(5, at(6, 8)), order(6, at(3, 20))], ORDERS),
        "order_items": (
            [item(51, 5, 31, 1, "12.50"), item(61, 6, 32, 1, "8.00", returned=True)], ITEMS)})


def mart_tuples(df):
    return sorted((r.metric_date, r.product_id, r.gross_revenue, r.avg_7d_revenue, r.return_rate,
                   r.inventory_days) for r in df.collect())


def test_weekly_refresh_and_rerun(spark, two_sales_dir, tmp_path):
    mart = str(tmp_path / "mart")
    got = mart_tuples(retail.refresh_mart_week(spark, two_sales_dir, AS_OF, mart_path=mart))
    sold, returned = Decimal("12.50"), Decimal("8.00")
    assert got == [
        (at(6).date(), 31, sold, sold, Decimal("0.0000"), Decimal("120.0")),
        (at(3).date(), 32, returned, returned, Decimal("1.0000"), Decimal("40.0")),
    ]
    report = retail.weekly_product_attention(spark, two_sales_dir, AS_OF).collect()
    assert {r.product_id: r.status_flag for r in report} == {31: "Overstocked", 32: "High Returns"}
    assert mart_tuples(retail.refresh_mart_week(spark, two_sales_dir, AS_OF, mart_path=mart)) == got


def test_refresh_returns_only_its_own_rows(spark, two_sales_dir, tmp_path):
    mart = str(tmp_path / "mart")
    retail.refresh_mart_week(spark, two_sales_dir, AS_OF, mart_path=mart)
    # nothing was sold on the day before
    assert retail.refresh_mart_daily(spark, two_sales_dir, AS_OF, mart_path=mart).count() == 0


def test_extreme_values_are_quarantined(spark, tmp_path):
    most = 2**31 - 1
    data = write_tables(spark, tmp_path / "in", {
        "products": ([product(1, "99999999.99", most), product(2, "1.00", 1)], PRODUCTS),
        "shop_orders": ([order(1, at(2))], ORDERS),
        "order_items": (
            [item(1, 1, 1, most, "99999999.99"), item(2, 1, 2, 1, "1.00")], ITEMS)})
    got = retail.refresh_mart_week(spark, data, AS_OF, mart_path=str(tmp_path / "mart"))
    assert [r.product_id for r in got.collect()] == [2]


def test_append_new_products(spark, tmp_path):
    when = dt.datetime(2025, 1, 2)

    def update(pid, name, price):
        return (pid, name, "cat", Decimal(price), None, 3, None, when)

    schema = PRODUCTS.split(", created_at")[0] + ", changed_at timestamp_ntz"
    data = write_tables(spark, tmp_path / "in", {
        "products": ([product(1, "5.00", 1)], PRODUCTS),
        "product_updates": (
            [update(1, "changed", "6.00"), update(2, "new", "7.00"), update(2, "new", "7.00"),
             update(3, "one", "1.00"), update(3, "two", "1.00"), update(4, "free", "0.00")],
            schema)})
    for _ in range(2):  # a rerun adds nothing
        rows = retail.append_new_products(spark, data, out_dir=str(tmp_path / "out")).collect()
        assert sorted((r.product_id, r.product_name) for r in rows) == [(1, "product 1"), (2, "new")]


def test_lookback_and_daily_slice(spark, tmp_path):
    # revenue 10, 20, ... 80 on days -8 ... -1
    orders = [order(i, at(9 - i)) for i in range(1, 9)]
    items = [item(i, i, 7, 1, f"{10 * i}.00") for i in range(1, 9)]
    d = write_tables(spark, tmp_path / "in", {
        "products": ([product(7, "100.00", 10)], PRODUCTS), "shop_orders": (orders, ORDERS),
        "order_items": (items, ITEMS)})
    week = mart_tuples(retail.refresh_mart_week(spark, d, AS_OF, mart_path=str(tmp_path / "w")))
    assert len(week) == 7
    assert week[0][0] == AS_OF - dt.timedelta(days=7) and week[0][3] == Decimal("15.00")
    assert week[-1][3] == Decimal("50.00")
    daily = mart_tuples(retail.refresh_mart_daily(spark, d, AS_OF, mart_path=str(tmp_path / "d")))
    assert daily == [week[-1]]


def test_rolling_average_ignores_gaps_and_growth(spark):
    totals = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1000, 1, 0), (1, dt.date(2024, 1, 2), 2000, 1, 0),
         (1, dt.date(2024, 1, 30), 6000, 1, 0)],
        "product_id long, metric_date date, revenue_cents long, total_units long, returned_units long")
    prods = spark.createDataFrame([(1, Decimal("1.00"), 0)], "product_id long, price decimal(10,2), current_inventory int")
    got = [r.avg_7d_revenue for r in retail.mart_candidates(totals, prods).orderBy("metric_date").collect()]
    assert got == [Decimal("10.00"), Decimal("15.00"), Decimal("30.00")]

    from pyspark.sql import Window
    rows = [(i, 100.0 if i == 0 else (150.0 if i == 7 else 1.0)) for i in range(8)]
    df = spark.createDataFrame(rows, "d int, rev double")
    w = Window.partitionBy(F.lit(1)).orderBy("d")
    g = [r[0] for r in df.select(growth(F.col("rev"), w, 7)).orderBy("d").collect()]
    assert g[:7] == [None] * 7 and g[7] == pytest.approx(0.5)
    zero = spark.createDataFrame([(i, 0.0 if i == 0 else 5.0) for i in range(8)], "d int, rev double")
    assert all(r[0] is None for r in zero.select(growth(F.col("rev"), w, 7)).collect())


def test_inventory_overflow_is_left_out(spark):
    totals = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 100, 1, 0), (2, dt.date(2024, 1, 1), 100, 1, 0)],
        "product_id long, metric_date date, revenue_cents long, total_units long, returned_units long")
    # stock x price / revenue: 99999.4/10 and 99999.5/10 days
    prods = spark.createDataFrame([(1, Decimal("0.01"), 999994), (2, Decimal("0.01"), 999995)],
                                  "product_id long, price decimal(10,2), current_inventory int")
    c = retail.mart_candidates(totals, prods)
    kept = {r.product_id: r.inventory_days for r in retail.mart_rows(c).collect()}
    assert kept == {1: Decimal("9999.9")}
    assert [r.product_id for r in retail.mart_overflow(c).collect()] == [2]


def test_dimension_type1_update(spark):
    now = dt.datetime(2025, 1, 15)
    current = spark.createDataFrame([product(1, "10.00", 5), product(2, "20.00", 5)], PRODUCTS)
    changes = spark.createDataFrame(
        [(1, "product 1", "cat", Decimal("10.00"), None, 5, None, dt.datetime(2025, 1, 2)),   # identical
         (2, "product 2", "cat", Decimal("25.00"), None, 5, None, dt.datetime(2025, 1, 2)),   # price change
         (2, "product 2", "cat", Decimal("21.00"), None, 5, None, dt.datetime(2025, 1, 1)),   # older change
         (3, "new", "cat", Decimal("5.00"), None, None, None, dt.datetime(2025, 1, 3)),        # new id
         (4, None, "cat", Decimal("5.00"), None, None, None, dt.datetime(2025, 1, 3))],        # ignored
        "product_id long, product_name string, category string, price decimal(10,2), cost decimal(10,2), current_inventory int, supplier_id long, changed_at timestamp_ntz")
    v = retail.upsert_dimension(current, changes, now)
    got = {r.product_id: (r.price, r.created_at, r.updated_at) for r in v.accepted.collect()}
    assert got == {1: (Decimal("10.00"), CREATED, None), 2: (Decimal("25.00"), CREATED, now),
                   3: (Decimal("5.00"), now, None)}
    assert [r.product_id for r in v.rejected.collect()] == [4]
    again = retail.upsert_dimension(v.accepted, changes, now).accepted
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, v.accepted.collect()))


def test_yearly_growth_uses_full_history(spark, tmp_path):
    days = 366
    orders = [order(i, at(days - 1 - i)) for i in range(days)]
    items = [item(i, i, 9, 1, "10.00" if i == 0 else "20.00") for i in range(days)]
    d = write_tables(spark, tmp_path, {
        "products": ([product(9, "10.00", 100)], PRODUCTS), "shop_orders": (orders, ORDERS),
        "order_items": (items, ITEMS)})
    rows = retail.product_performance_7d(spark, d, AS_OF).orderBy("metric_date").collect()
    assert len(rows) == 8
    assert rows[-1].metric_date == AS_OF and rows[-1].yoy_growth == pytest.approx(1.0)


def test_refresh_filter_reaches_the_scan(spark, two_sales_dir):
    r = retail.accepted_retail(spark, two_sales_dir)
    plan = retail.refresh_candidates(r, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "order_date" in plan.split("PushedFilters")[1] if "PushedFilters" in plan else False
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def brute_force_replay(orders, start, end, daily):
    """Per run: visible completed orders, 8-day read, 7-row average; last writer wins."""
    mart = {}
    day = start
    while day <= end:
        midnight = dt.datetime(day.year, day.month, day.day)
        since = midnight - dt.timedelta(days=8)
        totals = {}
        for when, ingested, cents in orders:
            if ingested < midnight and when >= since:
                totals[when.date()] = totals.get(when.date(), 0) + cents
        dates = sorted(totals)
        for i, d in enumerate(dates):
            window = [totals[x] for x in dates[max(0, i - 6):i + 1]]
            avg = (2 * sum(window) + len(window)) // (2 * len(window))
            keep = d == day - dt.timedelta(days=1) if daily else d >= day - dt.timedelta(days=7)
            if keep:
                mart[d] = (Decimal(totals[d]) / 100, Decimal(avg) / 100)
        day += dt.timedelta(days=1)
    return mart


@pytest.mark.parametrize("daily", [True, False])
def test_replay_matches_brute_force(spark, tmp_path, daily):
    orders, items, facts = [], [], []
    for i in range(20):
        when = at(20 - i, 10)
        late = dt.timedelta(days=3) if i % 4 == 0 else dt.timedelta(minutes=5)
        price = f"{10 + i}.{i:02d}"
        orders.append((i, 1, when, "completed", Decimal("0.00"), "card", when + late))
        items.append(item(i, i, 7, 1, price))
        facts.append((when, when + late, int(Decimal(price) * 100)))
    d = write_tables(spark, tmp_path / "in", {
        "products": ([product(7, "10.00", 1000)], PRODUCTS), "shop_orders": (orders, ORDERS),
        "order_items": (items, ITEMS)})
    start, end = AS_OF - dt.timedelta(days=6), AS_OF
    job = retail.replay_daily_refresh if daily else retail.replay_weekly_refresh
    got = {r.metric_date: (r.gross_revenue, r.avg_7d_revenue)
           for r in job(spark, d, start, end, mart_path=str(tmp_path / "mart")).collect()}
    assert got == brute_force_replay(facts, start, end, daily)
    # a restart after every run has finished repeats nothing and changes nothing
    again = {r.metric_date: (r.gross_revenue, r.avg_7d_revenue)
             for r in job(spark, d, start, end, mart_path=str(tmp_path / "mart")).collect()}
    assert again == got
