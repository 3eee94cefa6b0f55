"""Approximate reports stay within their stated error against exact brute force."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from ledgerline.plans import claims, racing, retail, traffic


def test_approx_daily_customers_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = traffic.approx_daily_customers(spark, folder)
    orders = retail.validate_orders(retail.read_table(spark, folder, "shop_orders")).accepted
    exact = orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, "order_day").collect()
    assert rows and all(r.orders == r.n for r in rows)
    errors = [abs(r.approx_customers - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_customer_sketches_of_large_days(spark):
    # made-up orders: 200,000 customers on one day, 30,000 on the next, three orders each
    orders = spark.range(690_000).select(
        F.when(F.col("id") < 600_000, F.lit(dt.datetime(2024, 5, 1)))
        .otherwise(F.lit(dt.datetime(2024, 5, 2))).alias("order_date"),
        F.when(F.col("id") < 600_000, F.col("id") % 200_000)
        .otherwise(F.col("id") % 30_000).alias("customer_id"))
    days = traffic.traffic_by_day(orders)
    got = {r.order_day.day: r for r in traffic.estimated(days).collect()}
    assert (got[1].orders, got[2].orders) == (600_000, 90_000)
    assert abs(got[1].approx_customers - 200_000) <= 0.03 * 200_000
    assert abs(got[2].approx_customers - 30_000) <= 0.03 * 30_000
    # the second day's customers all came on the first day too
    both = traffic.estimated(traffic.merged(days)).first()
    assert abs(both.approx_customers - 200_000) <= 0.03 * 200_000


def test_monthly_customers_add_each_night_once(spark, data_root, tmp_path):
    folder, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "traffic")
    for day in (28, 29, 29, 30):
        got = traffic.monthly_customers(spark, folder, dt.date(2024, 11, day), path)
    orders = retail.accepted_retail(spark, folder, ingested_before=dt.date(2024, 11, 30)).orders
    exact = orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("exact"))
    rows, want = {r.month: r for r in got.collect()}, exact.collect()
    assert len(rows) == len(want) > 1
    for r in want:
        assert rows[r.month].orders == r.n
        assert abs(rows[r.month].approx_customers - r.exact) <= 0.03 * r.exact


def rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_claim_amount_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = claims.approx_claim_amount_quantiles(spark, folder).collect()
    acc = claims.accepted_claims(spark, folder).where(F.col("billed_amount").isNotNull())
    groups = {}
    for r in acc.select(F.lower("service_type").alias("g"), "billed_amount").collect():
        groups.setdefault(r.g, []).append(r.billed_amount)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.service_type.lower() if r.service_type else None]
        assert r.amounts == len(vals)
        assert rank_ok(vals, 0.5, r.p50_billed) and rank_ok(vals, 0.9, r.p90_billed)


def test_lap_time_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = racing.lap_time_quantiles(spark, folder).collect()
    laps = racing.lap_times(spark, folder).where(F.col("lap_time_s").isNotNull()).collect()
    groups = {}
    for r in laps:
        groups.setdefault((r.series, r.season, r.round, r.session, r.driver), []).append(float(r.lap_time_s))
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.series, r.season, r.round, r.session, r.driver)]
        assert r.timed_laps == len(vals)
        assert rank_ok(vals, 0.5, r.p50_lap_s) and rank_ok(vals, 0.9, r.p90_lap_s)
