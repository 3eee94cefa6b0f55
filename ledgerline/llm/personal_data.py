"""Find and redact personal data with checked patterns and boosted trees.

Two sets of patterns propose spans of four kinds: e-mail addresses, IP addresses, payment
cards and phone numbers. Strict patterns whose matches pass the kind's check (octets up to
255, card checksum, number of digits) are always taken. Loose patterns propose more, and
overlapping, spans that the strict ones miss: a card next to other digits, a phone number
without country code, an address with its at sign spelled out.

Boosted trees score the loose spans by format and context. They learn from spans of the same
documents whose nature is known: those inside a strict span, described as if written without
country code, are right, and those that can't be what they look like (a failed checksum, part
of a longer number, no top-level domain) are wrong. All others are what the trees decide on;
they count neither for nor against the fit. Equal descriptions are counted together, so the
fit and the thresholds rest on all documents. A kind's threshold is a half, or more if the
wanted precision on spans held out from the fit needs it. A kind without examples of both
sorts leaves nothing to learn; its loose spans are taken unless they are known to be wrong.

Everything runs as column expressions in one pass over the documents, without a shuffle:
the fitted trees become nested conditions. Defined cases: a null text is empty and has no
spans; repeated rows are each reported; spans count code points from 0, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import shared_root

KINDS = ("email", "ip", "card", "phone")  # in the order in which spans are listed
ADDRESS = "A-Za-z0-9._%+-"
# Possessive repeats and look-behinds leave the matches as they are and keep them linear in
# the length of the text.
STRICT = {
    "email": rf"(?:\G|(?<![{ADDRESS}]))[{ADDRESS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?<![{ADDRESS}])[{ADDRESS}]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++"
    r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"(?<![0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
KIND, START, END = "kind_no", "start", "end"
PART = 256  # matches gathered at once
CONTEXT = 24  # characters before and after a span that its features look at
LONGEST = 64  # lengths above count as this, which bounds the number of different descriptions
# accidental matches among the spans not known to be wrong, for each that is: a tenth of all
# numbers pass the checksum
ACCIDENTS = {KINDS.index("card"): 1 / 9}
FEATURES = (
    "is_email", "is_card", "is_phone", "length", "digits", "separators",
    "joined_before", "joined_after", "announced",
)


def _spans(
    text: str, kind: str, pattern: str, check: Callable[[Column], Column] | None = None
) -> Column:
    """All leftmost non-overlapping matches that pass ``check``, with place and context.

    Growing an array copies it, so matches are gathered in parts of ``PART``, which keeps
    the work in proportion to the length of the text.
    """
    gaps, hits = F.split(F.col(text), pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    around = F.zip_with(
        F.slice(gaps, 1, F.size(gaps) - 1), F.slice(gaps, 2, F.size(gaps)),
        lambda before, after: F.struct(
            F.char_length(before).alias("skipped"),
            F.right(before, F.lit(CONTEXT)).alias("before"),
            F.left(after, F.lit(CONTEXT)).alias("after"),
        ),
    )
    pieces = F.zip_with(hits, around, lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    kind_no = F.lit(KINDS.index(kind)).alias("kind_no")
    none = F.expr(
        "cast(array() as array<struct<kind_no int, start int, end int, hit string, "
        "before string, after string>>)"
    )

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]["skipped"]
        end = start + F.char_length(piece["hit"])
        span = F.struct(
            kind_no, start.alias("start"), end.alias("end"), piece["hit"].alias("hit"),
            piece["gap"]["before"].alias("before"), piece["gap"]["after"].alias("after"),
        )
        longer = F.concat(so_far["out"], F.array(span))
        if check:
            longer = F.when(check(piece["hit"]), longer).otherwise(so_far["out"])
        return F.struct(end.alias("at"), longer.alias("out"))

    def add_part(so_far: Column, part: Column) -> Column:
        found = F.aggregate(part, F.struct(so_far["at"].alias("at"), none.alias("out")), add)
        return F.struct(
            found["at"].alias("at"), F.concat(so_far["parts"], F.array(found["out"])).alias("parts")
        )

    def locate(pieces: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(pieces), F.lit(1)), F.lit(PART)),
            lambda first: F.slice(pieces, first, PART),
        )
        start = F.struct(F.lit(0).alias("at"), F.slice(F.array(none), 1, 0).alias("parts"))
        return F.flatten(F.aggregate(parts, start, add_part, lambda x: x["parts"]))

    # as the variable of a function, the matches are searched once and not for every part
    located = F.element_at(F.transform(F.array(pieces), locate), 1)
    needed = {"email": "@|[(\\[]at[)\\]]", "phone": "[0-9]"}.get(kind, "[0-9]")
    needed = r"\+[0-9]" if pattern.startswith(r"\+") else needed
    return F.when(F.col(text).rlike(needed), located).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _octet(part: Column) -> Column:
    part = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return (F.length(part) <= 3) & (F.left(part, F.lit(3)).cast("int") <= 255)


CHECKS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, "[.]"), _octet),
    "card": lambda hit: F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit)),
    "phone": lambda hit: F.length(_digits(hit)).between(8, 15),
}


def _strict_spans(text: str, kind: str) -> Column:
    """The strict matches that pass the check of their kind."""
    return _spans(text, kind, STRICT[kind], CHECKS[kind])


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(
        spans,
        lambda s: (s["kind_no"] == one["kind_no"])
        & (s["start"] < one["end"])
        & (one["start"] < s["end"]),
    )


def _is_wrong(span: Column) -> Column:
    """Whether a loose span can't be what it looks like."""
    return (
        F.when(span["kind_no"] == KINDS.index("email"), ~span["hit"].rlike("[A-Za-z]{2}$"))
        .when(span["kind_no"] == KINDS.index("card"), ~F.call_function("luhn_check", _digits(span["hit"])))
        .otherwise(span["before"].rlike("(?:[A-Za-z_]|[0-9][.-])$") | span["after"].rlike("^[.-][0-9]"))
    )


def _features(span: Column) -> Column:
    """Format and context, the same with and without country code or spelled-out signs."""
    hit = F.regexp_replace(span["hit"], r" ?(?:@|[(\[]at[)\]]) ?", "@")
    hit = F.regexp_replace(hit, r"[(\[]dot[)\]]", ".")
    hit = F.when(span["kind_no"] == KINDS.index("email"), F.regexp_replace(hit, " ", "")).otherwise(hit)
    before = F.regexp_replace(span["before"], r"\+[0-9]{1,3}[\x20(.-]*$", "")
    is_kind = [(span["kind_no"] == KINDS.index(k)) for k in ("email", "card", "phone")]
    values = [
        *is_kind,
        F.least(F.char_length(hit), F.lit(LONGEST)),
        F.least(F.length(_digits(hit)), F.lit(LONGEST)),
        F.least(F.length(F.regexp_replace(hit, r"[^\x20().-]", "")), F.lit(LONGEST)),
        before.rlike(r"[\w=#/.-]$"),
        span["after"].rlike(r"^(?:[\w=#/%]|-\w)"),
        before.rlike(r"(?i)\b(phone|tel|call|fax|mobile|card|visa|mail|contact)\b\W*$"),
    ]
    return F.struct(*[v.cast("double").alias(n) for n, v in zip(FEATURES, values)])


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``strict``, the checked spans, and ``loose``, the others with features and what is known."""
    value = docs.withColumn("value", F.coalesce(F.col(text), F.lit("")))
    strict = [_strict_spans("value", kind) for kind in KINDS]
    found = value.withColumn("strict", F.concat(*strict)).withColumn(
        "proposed", F.concat(*[_spans("value", k, p) for k, p in LOOSE.items()])
    )
    described = F.transform(
        "proposed",
        lambda s: F.struct(
            s["kind_no"].alias("kind_no"), s["start"].alias("start"), s["end"].alias("end"),
            _overlaps(F.col("strict"), s).alias("known"), _is_wrong(s).alias("wrong"),
            (F.pmod(F.xxhash64(s["hit"], s["before"], s["after"]), F.lit(5)) == 0).alias("held_out"),
            _features(s).alias("features"),
        ),
    )
    return found.withColumn("loose", described).drop("value", "proposed")


def _tree(node: JavaObject, features: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(
        features[FEATURES[split.featureIndex()]] <= float(split.threshold()),
        _tree(node.leftChild(), features),
    ).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Scores of loose spans, and the score from which each kind is taken."""

    def __init__(self, trees: list[tuple[float, JavaObject]], thresholds: dict[int, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, features: Column) -> Column:
        margin = reduce(
            Column.__add__, [_tree(root, features) * w for w, root in self.trees], F.lit(0.0)
        )
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, span: Column) -> Column:
        chosen = [
            (span["kind_no"] == kind) & (self.score(span["features"]) >= least)
            for kind, least in self.thresholds.items()
        ]
        return reduce(Column.__or__, chosen, F.lit(False))


def fit_span_model(candidates: DataFrame, min_precision: float = 0.95, trees: int = 10) -> SpanModel:
    """Fit on four fifths of the loose spans of known nature; the others set the thresholds."""
    shared_root(candidates.sparkSession)  # checkpoints go to the shared folder
    counted = (
        candidates.select(F.explode("loose").alias("span"))
        .where("span.known or span.wrong")
        .select("span.kind_no", "span.held_out", F.col("span.known").cast("double").alias("label"), "span.features.*")
        .groupBy("kind_no", "held_out", "label", *FEATURES)
        .agg(F.count("*").alias("n"))
        .checkpoint(eager=True)
    )
    fitted_on = counted.where("not held_out")
    sorts = {(r.kind_no, r.label) for r in fitted_on.select("kind_no", "label").distinct().collect()}
    learned = [k for k in range(len(KINDS)) if {(k, 0.0), (k, 1.0)} <= sorts]
    model = SpanModel([], {KINDS.index(k): 0.0 for k in LOOSE})
    if not learned:
        return model
    weight = F.col("n").cast("double")
    for kind, share in ACCIDENTS.items():
        weight = F.when((F.col("kind_no") == kind) & (F.col("label") == 0), F.col("n") * share).otherwise(weight)
    rows = fitted_on.where(F.col("kind_no").isin(learned)).withColumn("weight", weight)
    fitted = GBTClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", maxIter=trees, maxDepth=3, seed=3
    ).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(rows))
    model.trees = [(w, t._java_obj.rootNode()) for w, t in zip(fitted.treeWeights, fitted.trees)]

    # precision of all spans at or above each twentieth of the score
    tested = (
        counted.where("held_out")
        .withColumn("step", F.floor(model.score(F.struct(*FEATURES)) * 20))
        .groupBy("kind_no", "step", "label")
        .agg(F.sum("n").alias("n"))
        .collect()
    )

    def precise(kind: int, step: int) -> bool:
        above = [r for r in tested if r.kind_no == kind and r.step >= step]
        right = sum(r.n for r in above if r.label)
        wrong = sum(r.n for r in above if not r.label) * ACCIDENTS.get(kind, 1)
        return right >= min_precision * (right + wrong)

    for kind in learned:
        model.thresholds[kind] = next(step for step in range(10, 22) if precise(kind, step)) / 20
    return model


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and start, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["kind_no"], s["start"], s["end"]))
    )
    return F.array_join(
        F.transform(
            ordered,
            lambda s: F.concat_ws(":", F.element_at(names, s[KIND] + 1), s[START], s[END]),
        ),
        ",",
    )


def with_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Adds ``spans``: the checked spans and the selected loose ones that touch none of them."""

    def plain(s: Column) -> Column:
        return F.struct(*[s[n].alias(n) for n in (KIND, START, END)])

    added = F.filter("loose", lambda s: ~s["known"] & ~s["wrong"] & model.selects(s))
    return candidates.withColumn(
        "spans", F.concat(F.transform("strict", plain), F.transform(added, plain))
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by the name of its kind in brackets."""
    whole = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    candidates = with_candidates(whole)
    found = with_spans(candidates, fit_span_model(candidates))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    by_start = F.array_sort(
        F.transform("spans", lambda s: F.struct(*[s[n].alias(n) for n in (START, END, KIND)]))
    )

    def replace(so_far: Column, s: Column) -> Column:
        before = F.substr("text", so_far["at"] + 1, s[START] - so_far["at"])
        added = F.when(
            s[START] >= so_far["at"],
            F.concat(so_far["out"], before, F.element_at(names, s[KIND] + 1)),
        ).otherwise(so_far["out"])
        return F.struct(F.greatest(so_far["at"], s[END]).alias("at"), added.alias("out"))

    clean = F.aggregate(
        by_start,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        replace,
        lambda x: F.concat(x["out"], F.substr("text", x["at"] + 1, F.char_length("text"))),
    )
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return found.select(
        *[(clean if c == text else F.col("document")[c]).alias(c) for c in docs.columns]
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind and the places of all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    candidates = with_candidates(docs)
    found = with_spans(candidates, fit_span_model(candidates))
    kinds = F.transform("strict", lambda s: s[KIND])
    counts = [
        F.size(F.array_remove(kinds, other)).cast("long") for other in range(len(KINDS))
    ]
    counts = [(F.size(kinds) - n).alias(f"n_{k}") for n, k in zip(counts, KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_written(F.col("strict")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
