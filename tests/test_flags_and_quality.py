from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.flags import age_band, approval_flags, status_flag
from ledgerline.operators.quality import (
    duplicate_keys,
    keys_with_spaces,
    not_null_rules,
    null_key_count,
    validate,
)
from ledgerline.operators.skew import dealt_anew


def test_age_band(spark):
    df = spark.createDataFrame([(a,) for a in [None, 17, 18, 34, 35, 49, 50, 64, 65]], "age int")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [
        "Unknown", "00-17", "18-34", "18-34", "35-49", "35-49", "50-64", "50-64", "65+"
    ]


def test_approval_flags_are_not_complements(spark):
    cases = [(10, "Pending", 1, 0), (10, None, 1, 0), (10, "denied", 0, 1), (0, "Approved", 0, 1),
             (None, "Denied", 0, 1), (None, "Approved", 0, 0), (-1, "Approved", 0, 0)]
    df = spark.createDataFrame([(Decimal(a) if a is not None else None, s) for a, s, _, _ in cases],
                               "amount decimal(18,2), status string")
    approved, denied = approval_flags("amount", "status")
    got = [(r[0], r[1]) for r in df.select(approved, denied).collect()]
    assert got == [(a, d) for _, _, a, d in cases]
    assert all(not (a and d) for a, d in got)


def test_status_flag_first_match(spark):
    cases = [("0.1001", "100", "High Returns"), ("0.1000", "60.0", "Normal"), ("0", "7.0", "Normal"),
             (None, None, "Normal"), (None, "60.1", "Overstocked"), ("0", "6.9", "Low Stock")]
    df = spark.createDataFrame(
        [(Decimal(r) if r else None, Decimal(d) if d else None) for r, d, _ in cases],
        "rate decimal(5,4), days decimal(5,1)",
    )
    assert [r[0] for r in df.select(status_flag("rate", "days")).collect()] == [c[2] for c in cases]


def test_key_audits(spark):
    df = spark.createDataFrame([(k,) for k in ["A", "A", " A", "", None, None]], "k string")
    assert keys_with_spaces(df, ["k"]).count() == 1
    assert null_key_count(df, "k", "n").collect()[0].n == 2
    dups = {(r.k, r.c) for r in duplicate_keys(df, "k").collect()}
    assert dups == {("A", 2), (None, 2)}


def test_validate_dedupes_and_rejects_conflicting_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (None, "z")]
    df = spark.createDataFrame(rows, "id long, v string")
    v = validate(df, not_null_rules(["id", "v"]), key=["id"])
    assert sorted(tuple(r) for r in v.accepted.collect()) == [(1, "a")]
    rejected = {(r.id, r.v): sorted(r.rules) for r in v.rejected.collect()}
    assert rejected == {
        (2, "b"): ["id_unique"], (2, "c"): ["id_unique"], (3, None): ["v_not_null"],
        (None, "z"): ["id_not_null"],
    }
    # every distinct input row lands on exactly one side
    assert v.accepted.count() + v.rejected.count() == df.distinct().count()


def test_validate_without_key_keeps_repeats(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    v = validate(df, not_null_rules(["id"]), dedupe=False)
    assert v.accepted.count() == 2 and v.rejected.count() == 1
    assert v.rejected.select(F.explode("rules")).collect()[0][0] == "id_not_null"


def test_upsert_inserts_replaces_and_never_deletes(spark):
    from ledgerline.operators.merge import upsert

    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([("B", 2), ("C", 3)], "v string, k long")
    got = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(tuple(r) for r in upsert(upsert(target, batch, ["k"]), batch, ["k"]).collect()) == got


def test_redealt_tables_get_more_partitions_with_more_data(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        parts = [dealt_anew(spark.range(n).groupBy("id").count()).rdd.getNumPartitions()
                 for n in (1_000, 200_000)]
    finally:
        spark.conf.set(size, before)
    assert parts[0] < parts[1]
