import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import packing

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    encode, library = packing.text_encoder(text), Tokenizer.from_str(text)
    rng = random.Random(8)
    letters = "aAbeéÉİßž019_'\"-.,<|>½²ª́Σς日\t\x1c\x85  \n  "
    texts = ["", " ", "It's we'll 'S don't''s", "a<|endoftext|> b", "x" * 500]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u2").tolist() == want, repr(text)


def test_every_token_lies_in_one_piece(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 1500)
    rng = random.Random(9)
    words = ["river", "boat", "loan", "bank", "tax", "fish", "rain", "sum"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 3, 30, 300])))) for i in range(60)]
    rows += [(60, None), (61, "bank " * 2000), (61, "bank " * 2000), (None, "without an id")]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = packing.packed_documents(docs, tokenizer_path, end_token=2, length=256).collect()

    library, want = Tokenizer.from_file(tokenizer_path), defaultdict(list)
    for name, text in rows:
        want[name].append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.start, p.sequence_id)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        found[p.doc_id].append((p.start, ids))
        assert any(d[p.start : p.start + len(ids)] == ids and len(d) == p.doc_tokens for d in want[p.doc_id])
    for name, documents in want.items():
        covered = sorted(at for start, ids in found[name] for at in range(start, start + len(ids)))
        assert covered == sorted(at for ids in documents for at in range(len(ids)))

    sequences = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(sequences[p.sequence_id])
        sequences[p.sequence_id].append(len(p.ids) // 4)
    assert all(sum(s).bit_count() == 1 and sum(s) <= 256 for s in sequences.values())


def test_neighbours_share_the_seeds_rare_terms():
    documents = [np.array(ids) for ids in ([1, 7, 2], [1, 5, 2], [1, 7, 7, 2], [1, 9, 2], [7, 1, 2])]
    weight = np.array([0, 0.1, 0.1, 0, 0, 3, 0, 2, 0, 3])
    index = packing.Index(documents, weight, mean_length=3)
    used = np.array([True, False, False, False, True])
    assert index.neighbours(0, used).tolist() == [2, 1, 3]


def test_report_derives_checksums(spark, sf_small, tokenizer_path):
    found = packing.packed_corpus(spark, sf_small)
    assert found.columns == [
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    ]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    library = Tokenizer.from_file(tokenizer_path)
    for p in found.limit(50).collect():
        ids = np.array([*library.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert packing.packed_documents(
        spark.createDataFrame([], SCHEMA), tokenizer_path, end_token=2
    ).count() == 0
