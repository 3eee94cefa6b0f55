"""How the vocabularies of a corpus's sources differ, over the frequent terms of each language.

A language keeps the terms that occur in at least ``min_documents`` of its documents. Most of
a corpus's distinct terms are rare, so they are never counted as a whole: an iceberg search
counts documents per byte prefix of its terms and drops every prefix in too few documents, since no
term that begins with it can be in more. The next level extends only the prefixes that are
left, until none is longer than the level. A term that ends within its level is counted
whole, and kept or dropped for good.

Between levels, the prefixes still alive travel as a bitmap of their hashes, whose size is
bounded (``HASH_BITS``). Prefixes that share a bit with another only cost counting; what is kept
is decided by exact counts alone.

Shares are smoothed and scaled to whole numbers, and every sum is exact. For the distances between
sources, the terms are dealt to blocks; a block adds up the differences for all pairs of its
sources as matrices, in tiles of ``TILE`` sources, so no task gathers all terms or all sources.

Defined cases: null text, language and source count as empty; a text without terms gives its
source a group without counts; a language without kept terms has distances of 0 and no term
rows; repeated rows each count as a document; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import shared_root

# bytes that separate terms become spaces, and A to Z lose their case
SEPARATED = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
HASH_BITS = 27  # at most 2**27 bits, 16 MB, tell which prefixes or terms are alive
BUCKET = 4096  # bytes of a part of the bitmap
FIRST_LEVEL = 8  # bytes, as long as most words; each level is three times as long as the one before
GATHERED = 500_000  # counts that a task gathers before it passes them on
TERMS = 2048  # kept terms of a block
TILE = 256  # sources that a task holds on either side of its pairs

IsAlive = Callable[[bytes, bytes], bool]


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters A to Z and of characters beyond ASCII."""
    return text.translate(SEPARATED).split()


def alive_terms(rows: DataFrame) -> Callable[[], IsAlive]:
    """Makes functions that tell whether (lang, term) may be among ``rows``; few others pass."""
    bits = min(HASH_BITS, max(15, math.ceil(math.log2(rows.count() + 1)) + 5))
    digest = F.xxhash64(F.concat("lang", F.lit(b"\0"), "term"))
    slot = digest.bitwiseAND(F.lit(2**bits - 1)) + 1  # the first part begins with slot 1
    parts = (
        rows.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(2**bits // 8, np.uint8)
    for part in parts:
        at = (part.part - 1) * BUCKET
        bitmap[at : at + BUCKET] = np.frombuffer(part.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.tobytes())

    def made() -> IsAlive:
        from xxhash import xxh64_intdigest

        bitmap, known = shared.value, {}

        def alive(lang: bytes, term: bytes) -> bool:
            key = lang + b"\0" + term
            found = known.get(key)
            if found is None:
                at = xxh64_intdigest(key, 42) & (2**bits - 1)
                if len(known) >= GATHERED:
                    known.clear()
                found = known[key] = bool(bitmap[at >> 3] >> (at & 7) & 1)
            return found

        return alive

    return made


def _columns(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def documents_per_prefix(
    docs: DataFrame, before: int, length: int, alive: Callable[[], IsAlive] | None
) -> DataFrame:
    """Rows (lang, term, whole, documents) for the terms longer than ``before`` bytes.

    Terms of up to ``length`` bytes are whole, longer ones are cut there. Only terms whose first
    ``before`` bytes are ``alive`` take part.
    """

    def emitted(counts: dict[tuple[bytes, bool], Counter]) -> pa.RecordBatch:
        rows = [(*key, term, n) for key, found in counts.items() for term, n in found.items()]
        lang, whole, term, n = zip(*rows) if rows else ((), (), (), ())
        columns = [pa.array(lang, pa.binary()), pa.array(term, pa.binary()), pa.array(whole, pa.bool_())]
        return pa.record_batch([*columns, pa.array(n, pa.int64())], names=["lang", "term", "whole", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[bytes, bool], Counter] = defaultdict(Counter)
        is_alive = alive() if alive else None
        for batch in batches:
            for text, lang in _columns(batch.select(["text", "lang"])):
                terms = set(terms_of(text))
                if is_alive:
                    terms = {t for t in terms if len(t) > before and is_alive(lang, t[:before])}
                long = {t for t in terms if len(t) > length}
                counts[lang, True].update(terms - long if long else terms)
                counts[lang, False].update({t[:length] for t in long})
                if sum(map(len, counts.values())) > GATHERED:
                    yield emitted(counts)
                    counts.clear()
        yield emitted(counts)

    found = docs.select("text", "lang").mapInArrow(
        count, "lang binary, term binary, whole boolean, documents bigint"
    )
    return found.groupBy("lang", "term", "whole").agg(F.sum("documents").alias("documents"))


def frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Rows (lang, term): the terms in at least ``min_documents`` documents of a language."""
    kept, before, length, alive = None, 0, FIRST_LEVEL, None
    while True:
        level = (
            documents_per_prefix(docs, before, length, alive)
            .where(F.col("documents") >= min_documents)
            .select("lang", "term", "whole")
            .checkpoint(eager=True)
        )
        whole = level.where("whole").select("lang", "term")
        kept = whole if kept is None else kept.union(whole)
        open_prefixes = level.where("not whole")
        if open_prefixes.isEmpty():
            return kept
        before, length, alive = length, 3 * length, alive_terms(open_prefixes)


class Places(dict):
    """Gives each term that may be alive a place from 1; all others have place 0."""

    def __init__(self, is_alive: Callable[[bytes], bool]):
        self.is_alive, self.terms = is_alive, [b""]

    def __missing__(self, term: bytes) -> int:
        place = 0
        if self.is_alive(term):
            place = len(self.terms)
            self.terms.append(term)
        self[term] = place
        return place


def term_counts(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows (lang, source, term, n): how often each source of a language uses each kept term."""
    alive = alive_terms(kept)

    def emitted(
        totals: dict[tuple[bytes, bytes], np.ndarray], places: dict[bytes, Places]
    ) -> Iterator[pa.RecordBatch]:
        terms = {lang: pa.array(found.terms, pa.binary()) for lang, found in places.items()}
        for (lang, source), total in totals.items():
            used = np.flatnonzero(total[1:]) + 1
            names = [pa.array([name] * len(used), pa.binary()) for name in (lang, source)]
            columns = [*names, terms[lang].take(pa.array(used)), pa.array(total[used])]
            yield pa.record_batch(columns, names=["lang", "source", "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_alive = alive()
        places: dict[bytes, Places] = {}
        totals: dict[tuple[bytes, bytes], np.ndarray] = {}
        for batch in batches:
            found = defaultdict(list)
            for text, lang, source in _columns(batch):
                if lang not in places:
                    places[lang] = Places(partial(is_alive, lang))
                terms = terms_of(text)
                at = map(places[lang].__getitem__, terms)
                found[lang, source].append(np.fromiter(at, np.int64, len(terms)))
            for key, parts in found.items():
                total = np.bincount(np.concatenate(parts), minlength=len(places[key[0]].terms))
                before = totals.get(key, total[:0])
                total[: len(before)] += before
                totals[key] = total
            # a term takes about 150 bytes, a count in an array takes 8
            if sum(map(len, places.values())) + sum(map(len, totals.values())) / 16 > 2 * GATHERED:
                yield from emitted(totals, places)
                places, totals = {}, {}
        yield from emitted(totals, places)

    found = docs.select("text", "lang", "source").mapInArrow(
        count, "lang binary, source binary, term binary, n bigint"
    )
    totals = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return totals.join(kept, ["lang", "term"], "left_semi")


def _share(n: str, total: str) -> Column:
    """The smoothed share of ``n`` in ``total`` plus 5 for each kept term, in billionths."""
    return F.expr(
        f"1 + (1000000000 * CAST({n} + 5 AS DECIMAL(25, 0)))"
        f" div CAST(greatest({total} + 5 * terms, 1) AS DECIMAL(25, 0))"
    )


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows (lang, source, other, value): summed differences of the shares of all kept terms.

    ``groups`` has (lang, source, terms, none), ``none`` being the share of a term the source
    lacks; ``counts`` has (lang, source, term, share) for the others.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / TILE).alias("tiles"), F.ceil(F.first("terms") / TERMS).alias("blocks")
    )
    blocks = F.greatest("blocks", F.lit(1))
    tile = F.pmod(F.xxhash64("source"), "tiles")
    lacking = groups.join(sizes, "lang").select(
        "lang", "source", "tiles", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        F.lit(None).cast("binary").alias("term"), F.col("none").alias("share"),
    )
    having = counts.join(sizes, "lang").select(
        "lang", "source", "tiles", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "share",
    )
    work = (
        lacking.union(having)
        .withColumn("tile", tile)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumn("left", F.least("tile", "with"))
        .withColumn("right", F.greatest("tile", "with"))
        .drop("tiles", "with")
    )

    def distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, left, right = key
        base = rows[rows["term"].isna()].sort_values("source").reset_index(drop=True)
        place = {source: at for at, source in enumerate(base["source"])}
        found = rows[rows["term"].notna()]
        terms, names = pd.factorize(found["term"])
        shares = np.repeat(base["share"].to_numpy()[:, None], len(names), axis=1)
        shares[found["source"].map(place).to_numpy(np.int64), terms] = found["share"]
        rights = np.flatnonzero(base["tile"] == right)
        out = []
        for a in np.flatnonzero(base["tile"] == left):
            value = np.abs(shares[a] - shares[rights]).sum(axis=1)
            pair = {"source": base["source"][a], "other": base["source"][rights], "value": value}
            out.append(pd.DataFrame(pair))
            if left != right:
                out.append(out[-1].rename(columns={"source": "other", "other": "source"}))
        columns = ["lang", "source", "other", "value", "seen"]
        if not out:
            return pd.DataFrame(columns=columns)
        return pd.concat(out).assign(lang=lang, seen=len(names))[columns]

    found = (
        work.groupBy("lang", "block", "left", "right")
        .applyInPandas(distances, "lang binary, source binary, other binary, value bigint, seen bigint")
        .where(F.col("source") != F.col("other"))
        .groupBy("lang", "source", "other")
        .agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    )
    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    # terms that neither source has are in none of the sums above
    unseen = (F.col("terms") - F.col("seen")) * F.abs(F.col("none") - F.col("other_none"))
    return (
        found.join(groups, ["lang", "source"])
        .join(others, ["lang", "other"])
        .select("lang", "source", "other", (F.col("value") + unseen).alias("value"))
    )


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` gives the distance to each other source of the language, part ``term`` the
    ``top_terms`` terms the source uses most in excess of the whole language. ``docs`` has (text,
    lang, source).
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    docs = docs.select(
        *(F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name) for name in ("text", "lang", "source"))
    )
    kept = frequent_terms(docs, min_documents).checkpoint(eager=True)
    counts = term_counts(docs, kept).checkpoint(eager=True)

    vocabularies = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(vocabularies, "lang", "left")
        .join(totals, ["lang", "source"], "left")
        .fillna(0, ["terms", "total"])
        .withColumn("none", _share("0", "total"))
        .checkpoint(eager=True)
    )
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total"))
    pairs = source_distances(groups.drop("total"), shares.select("lang", "source", "term", "share"))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = (
        counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
        .join(whole, "lang").join(vocabularies, "lang")
        .select("lang", "term", _share("lang_n", "lang_total").alias("usual"))
    )
    excess = (
        shares.join(usual, ["lang", "term"])
        .where(F.col("share") > F.col("usual"))
        .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    )

    largest_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(largest_first)
    ranked_terms = excess.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    parts = {"pair": pairs.withColumnRenamed("other", "item").withColumn("rank", rank), "term": ranked_terms}
    texts = [F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    selected = [
        rows.select(*texts, F.lit(part).alias("part"), F.col("item").cast("string").alias("item"), "value", "rank")
        for part, rows in parts.items()
    ]
    return selected[0].union(selected[1])


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ in each language."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
