import random
import re
from collections import Counter, defaultdict

from ledgerline.llm import source_divergence as divergence

SCHEMA = "text string, lang string, source string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def brute_force(rows, min_documents, top_terms):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang, in_documents in documents.items():
        kept = [term for term, n in in_documents.items() if n >= min_documents]
        sources = [source for of, source in counts if of == lang]

        def shares(n, kept=kept):
            total = sum(n[term] for term in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share = {source: shares(counts[lang, source]) for source in sources}
        usual = shares(sum((counts[lang, source] for source in sources), Counter()))
        for source in sources:
            own = share[source]
            pairs = [
                (-sum(abs(own[t] - share[other][t]) for t in kept), other.encode(), other)
                for other in sources if other != source
            ]
            terms = [
                (usual[t] - own[t], t.encode(), t)
                for t in kept if counts[lang, source][t] and own[t] > usual[t]
            ]
            for part, items in {"pair": sorted(pairs), "term": sorted(terms)[:top_terms]}.items():
                found |= {(lang, source, part, i, -v, at) for at, (v, _, i) in enumerate(items, 1)}
    return found


def rows_of(spark, rows, **options):
    return {tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_equals_brute_force(spark, monkeypatch):
    for name, size in {"GATHERED": 50, "TERMS": 8, "TILE": 3}.items():
        monkeypatch.setattr(divergence, name, size)  # several flushes, blocks and tiles
    rng = random.Random(7)
    words = ["the", "Then", "thenceforward", "thenceforwardness", "É", "éa", "日本語の単語", "a" * 70, "b"]
    words += ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(60)]
    rows = [
        (rng.choice(" .1\n").join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
         rng.choice(["s1", "s2", "s3", "s4", "s5", "é", "", None]))
        for _ in range(300)
    ]
    rows += [(None, "en", "silent"), ("12 34", "en", "silent"), ("once only", "xx", "a"), ("", "xx", "b")]
    rows += rows[:5]
    want = brute_force(rows, 12, 6)
    assert rows_of(spark, rows, min_documents=12, top_terms=6) == want
    assert {("xx", "a", "pair", "b", 0, 1), ("xx", "b", "pair", "a", 0, 1)} <= want


def test_no_documents(spark):
    assert rows_of(spark, []) == set()


def test_few_dead_terms_pass_the_bitmap(spark):
    rows = spark.createDataFrame([(b"en", f"t{i}".encode()) for i in range(500)], "lang binary, term binary")
    alive = divergence.alive_terms(rows)()
    assert all(alive(b"en", f"t{i}".encode()) for i in range(500))
    assert sum(alive(b"fr", f"t{i}".encode()) for i in range(500)) < 50
