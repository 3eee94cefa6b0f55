import random
import re

from ledgerline.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def passes_checksum(digits):
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    if kind == "ip":
        return all(int(part) <= 255 for part in hit.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_checksum(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def test_strict_spans_equal_the_patterns(spark):
    """All data here is made up for the test."""
    rng = random.Random(10)
    pieces = ["4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "+49 (30) 1234-567", "+1 2", "a@b.co",
              "a@b", "é", "x.y%z@q-r.s.t", "12", "-", ".", " ", ", ", "@", "+", "\n", "5500005555555559", "00000000.1.1.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(400)]
    texts += [None, "10.0.0.1, " * 3000, "12 x" * 3000, " +49 30 1234567;" * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.with_candidates(docs).select("doc_id", "strict.kind_no", "strict.start", "strict.end")
    for row in found.collect():
        want = [
            (kind_no, hit.start(), hit.end())
            for kind_no, kind in enumerate(personal_data.KINDS)
            for hit in re.finditer(PATTERNS[kind], texts[row.doc_id] or "")
            if is_valid(kind, hit[0])
        ]
        assert sorted(zip(row.kind_no, row.start, row.end)) == sorted(want), texts[row.doc_id]
