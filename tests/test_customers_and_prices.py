import datetime as dt
import math

import pytest

from conftest import write_tables
from ledgerline.plans import adjusted_prices, customers
from test_retail import ITEMS, ORDERS, PRODUCTS, item, order, product

BARS = "ticker string, date date, close double, adj_close double"
ACTIONS = "ticker string, ex_date date, action string, value double"


def bought(oid, customer, month, day=3, status="completed"):
    row = list(order(oid, dt.datetime(2024, month, day), status))
    row[1] = customer
    return tuple(row)


@pytest.fixture
def shop(spark, tmp_path):
    return write_tables(spark, tmp_path, {
        "products": ([product(p, "1.00", 1) for p in (1, 2, 3)], PRODUCTS),
        "shop_orders": ([
            bought(1, 5, 1), bought(2, 5, 3), bought(3, 5, 3, 9), bought(4, 6, 1), bought(5, 7, 3),
            bought(6, 6, 2, status="shipped")], ORDERS),
        "order_items": ([
            item(1, 1, 1, 1, "1.00"), item(2, 1, 2, 1, "1.00"), item(3, 1, 2, 4, "1.00"),
            item(4, 2, 1, 1, "1.00"), item(5, 3, 2, 1, "1.00"), item(6, 3, 1, 1, "1.00"),
            item(7, 4, 3, 1, "1.00"), item(8, 6, 3, 1, "1.00"), item(9, 6, 1, 1, "1.00")], ITEMS)})


def test_retention_counts_customers_by_their_first_month(spark, shop):
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    found = customers.customer_retention(spark, shop).collect()
    assert sorted(map(tuple, found)) == [
        (january, 0, 2, 2, 1.0, 2), (january, 2, 1, 2, 0.5, 2), (march, 0, 1, 1, 1.0, 1)]


def test_products_bought_together(spark, shop):
    found = customers.products_bought_together(spark, shop).collect()
    assert [tuple(r)[:5] for r in found] == [(1, 2, 2, 3, 2)]
    assert math.isclose(found[0].lift, 2 * 4 / (3 * 2))


def test_lines_of_products_bought_together_meet_orders_and_products_once(spark, shop):
    def joins(table):
        plan = table._jdf.queryExecution().analyzed().toString()
        return plan.count("Join LeftSemi"), plan.count("Deduplicate")

    accepted, _ = joins(customers.accepted_retail(spark, shop).accepted_items())
    found, uses = joins(customers.products_bought_together(spark, shop))
    assert found == uses * accepted > 0


def test_adjusted_closes_follow_later_splits_and_dividends(spark, tmp_path):
    def day(n):
        return dt.date(2024, 1, n)

    bars = [
        ("A", day(1), 100.0, 45.0), ("A", day(2), float("nan"), None), ("A", day(3), 50.0, 1.0),
        ("A", day(3), 50.0, 1.0), ("A", day(8), 60.0, None), ("a", day(1), 9.0, 9.0)]
    actions = [
        ("A", day(3), " Split", 2.0), ("A", day(4), "DIVIDEND ", 5.0), ("A", day(4), "DIVIDEND ", 5.0),
        ("A", day(1), "dividend", 50.0),  # before any close
        ("A", day(9), "split", 10.0),  # after the last bar
        ("A", day(5), "name change", 3.0), ("A", day(5), "split", 0.0), ("A", day(5), "split", None)]
    data = write_tables(spark, tmp_path / "in", {"traded_bars": (bars, BARS), "corporate_actions": (actions, ACTIONS)})
    found = adjusted_prices.repair_adjusted_closes(spark, data, str(tmp_path / "out")).collect()
    assert {(r.ticker, r.date): r.expected_adj_close for r in found} == {
        ("A", day(3)): pytest.approx(45.0), ("A", day(8)): 60.0}
    stored = spark.read.parquet(str(tmp_path / "out" / "traded_bars.parquet"))
    assert stored.count() == 5
    again = write_tables(spark, tmp_path / "again", {
        "traded_bars": ([tuple(r) for r in stored.collect()], BARS), "corporate_actions": (actions, ACTIONS)})
    assert adjusted_prices.repair_adjusted_closes(spark, again).count() == 0
