import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as hard

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows, is_anchor, n_positives=5, n_negatives=10, low=30, high=90):
    """All scores of every anchor, sorted."""
    usable = [
        (i, label, [int(np.floor(256 * x)) for x in vector])
        for i, label, vector in rows
        if i is not None and label is not None and vector
        and all(x is not None and np.isfinite(x) for x in vector)
    ]
    found = set()
    for anchor, own_label, query in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i, label)
            for i, label, vector in usable
            if len(vector) == len(query)
        )
        positives = [(-s, i) for s, i, label in scored if label == own_label and i != anchor]
        for positive_score, positive in positives[:n_positives]:
            negatives = [
                (-s, i) for s, i, label in scored
                if label != own_label and low * positive_score <= -100 * s <= high * positive_score
            ]
            for rank, (score, negative) in enumerate(negatives[:n_negatives], 1):
                found.add((anchor, positive, rank, negative, positive_score, score))
    return found


def test_search_equals_brute_force(spark, monkeypatch):
    for name, size in {"PAGE": 64, "LEAF": 8, "BLOCK": 5, "SAMPLE": 40}.items():
        monkeypatch.setattr(hard, name, size)  # many pages, leaves and blocks
    rng = np.random.default_rng(5)
    centers = rng.standard_normal((12, 6))
    vectors = np.round(centers[rng.integers(0, 12, 700)] + 0.4 * rng.standard_normal((700, 6)), 1)
    rows = [(i, int(i * 7 % 4), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(i, int(i % 3), rows[3][2]) for i in range(700, 900)]  # one vector many times
    rows += [(901, None, [1.0] * 6), (902, 1, None), (903, 1, [float("nan")] * 6), (904, 1, [None] * 6),
             (None, 1, [1.0] * 6), (905, 1, []), (920, 1, [1.0, 2.0]), (921, 1, [1.0, 1.0]), (922, 2, [1.0, 0.5])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard.hard_negatives(table, F.col("vec_id") % 20 == 0)
    want = brute_force(rows, lambda i: i % 20 == 0)
    assert {tuple(r) for r in found.collect()} == want
    assert any(anchor == 920 for anchor, *_ in want)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard.hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [1.0])], SCHEMA)
    assert hard.hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert hard.hard_negatives(one, F.lit(True)).count() == 0


def test_leaves_hold_every_row_once():
    vectors = np.random.default_rng(6).integers(-9, 9, (1000, 5))
    leaves = hard.tiled(vectors, leaf=16)
    assert sorted(np.concatenate(leaves)) == list(range(1000))
    assert max(map(len, leaves)) <= 16


def test_large_products_stay_exact():
    a = np.array([[2**30 + 1, 1]])
    assert hard.products(a, a)[0, 0] == (2**30 + 1) ** 2 + 1


def test_registered_search_moves_labels(spark, sf_small):
    moved = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    rows = [
        (r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding) for r in moved
    ]
    found = hard.embedding_hard_negatives(spark, sf_small)
    assert found.columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    ]
    assert {tuple(r) for r in found.collect()} == brute_force(rows, lambda i: i % 100 == 0)
