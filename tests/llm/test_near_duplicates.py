import random
from itertools import combinations

import numpy as np

from ledgerline.llm import simhash
from ledgerline.llm.components import connected_components
from ledgerline.llm.embeddings import near_duplicate_vectors


def reachable(n, links):
    """The smallest node that each of n nodes reaches."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 60)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    got = {r.node: r.root for r in found.collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(50, 60), 50)}
    none = spark.createDataFrame([], "a long, b long")
    assert connected_components(none, "a", "b").count() == 0


def test_masks_cover_every_three_bits():
    masks = simhash.covering_masks()
    for bits in combinations(range(64), 3):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 8)  # both ways of linking take part
    rng = random.Random(3)
    base = rng.getrandbits(64)
    prints = {base}
    while len(prints) < 60:
        flips = sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 6])))
        prints.add(rng.choice(sorted(prints)) ^ flips)
    prints |= {rng.getrandbits(64) for _ in range(40)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(i, j) for i, j in combinations(range(len(signed)), 2)
            if ((signed[i] ^ signed[j]) & (2**64 - 1)).bit_count() <= 3]
    want = reachable(len(signed), near)
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    place = {p: i for i, p in enumerate(signed)}
    links = [(place[r.a], place[r.b]) for r in found.collect()]
    assert set(map(tuple, map(sorted, links))) <= set(near)
    assert reachable(len(signed), links) == want


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (7, "another text", 3),
            (8, None, 4), (9, "", 5), (None, "has no id", 6), (None, "has no id either", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fp for r in kept.collect()) == [2, 3, 4, 6, 7]
    assert simhash.keep_one_per_group(docs.where("false")).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((20, 16))
    vectors = np.concatenate([c + 0.25 * rng.standard_normal((15, 16)) for c in centers])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16),
             (304, [None] * 16), (305, [1.0])]
    units = np.array([r[1] for r in rows[:301]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    roots = reachable(301, list(zip(*np.nonzero(near))))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(table).collect()}
    assert got == {
        **{i: (int(near[i].sum()) - 1, roots[i], roots[i] == i) for i in range(301)},
        **{i: (0, i, True) for i in range(301, 306)},
    }
