import os
import re

import pytest

from ledgerline.llm import decontaminate, language_model, page_text, personal_data, segmentation
from ledgerline.llm.token_counts import count_tokens

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR is not set")


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@needs_vocabularies
def test_token_counts_equal_the_tokenizer_and_are_cached(spark, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(VOCABULARIES, "byte_bpe_50k.json"), str(tmp_path / "cache")
    latin = "".join(map(chr, [9, 10, 13, *range(32, 127), *range(161, 592)]))
    texts = ["Hello world", "Hello world", None, "", latin, " ".join(latin), "漢字 текст", "a  \n b",
             "one<|endoftext|>two", "it's 12 o'clock"]
    tokenizer = Tokenizer.from_file(path)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    for _ in range(2):
        rows = count_tokens(table(spark, texts), path, cache).orderBy("doc_id").collect()
        assert [r.n_tokens for r in rows] == want
        assert spark.read.parquet(cache).count() == 8  # the second run appends nothing
    assert count_tokens(table(spark, texts).where("false"), path, cache).count() == 0


@needs_vocabularies
def test_segmentations_are_the_best_and_decode(spark):
    pieces = segmentation.Pieces(segmentation.read_model())

    def all_ways(word, before=""):
        if not word:
            yield 0.0, ()
        for end in range(1, len(word) + 1):
            here, found = word[:end], pieces.ids.get(word[:end])
            ids, score = ([found[0]], found[1]) if found else (pieces.encode(here), pieces.unknown)
            if found or end == 1 and word[0] not in pieces.ids:
                both = pieces.encode(before) + ids
                misfit = segmentation.MISFIT if before and pieces.encode(before + here) != both else 0.0
                yield from ((score - misfit + s, (*ids, *more)) for s, more in all_ways(word[end:], here))

    for word in ("▁window", "▁▁a", "▁é漢x", ".,;"):
        best = sorted((s for s, _ in all_ways(word)), reverse=True)[:4]
        assert [s for s, _ in pieces.segment(word, 4)] == pytest.approx(best)
    texts = ["Hello, world  twice ", "", None, "漢字\n\tx", " lead"]
    rows = segmentation.encode_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [pieces.decode(r.encoding.pieces) for r in rows] == [t or "" for t in texts]
    assert all(r.encoding.round_trip for r in rows)
    assert len(rows[0].encoding.alternatives) == 2 and rows[1].encoding.alternatives == []


@needs_vocabularies
def test_first_segmentation_is_the_encoding_of_the_model(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    texts = ["the other window, (which) had been  closed", "x=1;y2 ...a.b", " Überraschung 漢字\n\tfin ",
             "unbelievably misunderstood counterexamples", "'quoted' it's 12 o'clock"]
    rows = segmentation.encode_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.encoding.pieces for r in rows] == [processor.encode(t) for t in texts]
    encoder = segmentation.Encoder(segmentation.Pieces(segmentation.read_model()), 4)
    for word in {w for t in texts for w in segmentation.CHUNK.findall("▁" + t.replace(" ", "▁"))}:
        ways = encoder.pieces.segment(word, 2)
        assert list(ways[0][1]) == encoder.pieces.encode(word)  # the search itself finds it
        own, cost = encoder.pieces.first_two(word)
        assert own == list(ways[0][1]) and (len(ways) == 1 or cost == ways[0][0] - ways[1][0] > 0)
    for word in ("▁window", "▁misunderstood", "▁counterexamples"):
        own, ways = encoder.pieces.encode(word), encoder.pieces.segment(word, 4)
        pieces, further = encoder.encode(word.replace("▁", ""))
        others = [list(ids) for _, ids in ways if list(ids) != own][:3]
        assert pieces.tolist() == own
        assert [way["changes"][0]["pieces"] for way in further] == others


@needs_vocabularies
@pytest.mark.parametrize("merges", [True, False])
def test_new_words_of_all_texts_are_searched_together(merges, monkeypatch):
    pieces = segmentation.Pieces(segmentation.read_model())
    pieces.merges = merges  # without merges, scores are added up
    texts = ["unbelievably misunderstood", "", "x=1;y2 漢字漢 ...", "Überraschung  misunderstood " + "ab" * 40]
    searches, search = [], pieces.first_two_of
    monkeypatch.setattr(pieces, "first_two_of", lambda words: searches.append(words) or search(words))
    encoder = segmentation.Encoder(pieces, 3)
    together = encoder.encode_all(texts)
    assert len(searches) == 1 and len(searches[0]) == len(encoder.best) > 8
    for word, (ids, cost) in zip(searches[0], search(searches[0])):
        ways = pieces.segment(word, 2)
        assert pieces.decode(list(memoryview(ids).cast("i"))) == word.replace("▁", " ").removeprefix(" ")
        if merges:
            assert list(memoryview(ids).cast("i")) == pieces.encode(word)
        assert cost == pytest.approx(ways[0][0] - ways[1][0] if len(ways) > 1 else float("inf"))
    alone = [segmentation.Encoder(pieces, 3).encode(text) for text in texts]
    assert [(p.tolist(), more) for p, more in together] == [(p.tolist(), more) for p, more in alone]


def test_benchmark_items_are_found_wherever_they_stand(spark):
    words = [f"w{i}" for i in range(3000)]
    item = " ".join(words[100:130])
    texts = [" ".join(words), item.upper() + "!", " ".join(words[:105]), None, "", "tiny item",
             "a tiny item", " ".join(words[100:115] + ["x"] + words[115:130])]
    items = spark.createDataFrame(
        [(1, item), (2, "tiny item"), (3, None), (4, " ".join(words[500:1500]))],
        "item_id long, text string")
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(0, 1), (0, 4), (1, 1), (5, 2), (7, 1)}
    left = decontaminate.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 6]
    assert decontaminate.contained_items(docs, items.where("false")).count() == 0


def test_benchmark_items_are_found_without_ids(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (1, item), (2, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item)], "item_id long, text string")
    found = decontaminate.contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, None), (1, None)}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [2]


def test_personal_data_spans_and_redaction(spark):
    # addresses and numbers are made up for this test
    texts = ["Mail é a.b@x.org, call +1 (415) 555-0199.", "4111 1111 1111 1111", "1.2.3.4 1.2.3.400",
             None, "", "1 " * 5000, "4111 1111 1111 1112", "a@b.c_d@e.f"]
    docs = table(spark, texts)
    found = personal_data.with_spans(
        personal_data.with_candidates(docs), personal_data.SpanModel([], {}))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert spans[0] == [(0, 7, 16), (3, 23, 40)]
    assert spans[1] == [(2, 0, 19)] and spans[2] == [(1, 0, 7)] and spans[7] == [(0, 0, 5), (0, 5, 11)]
    assert spans[3] == spans[4] == spans[5] == spans[6] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "Mail é [EMAIL], call [PHONE]." and clean[3] is None and clean[6] == texts[6]


@pytest.mark.parametrize("copies", [1, 40])
def test_common_plain_phone_numbers_are_redacted(spark, copies):
    # addresses and numbers are made up for this test
    known = ["call +1 415 555 0{0} now", "or +1 212-555-0{0}.", "ask +1 (646) 555-0{0}", "write to m{0}@x.org",
             "part 7-415-555-0{0}-2", "no 4111 1111 1111 1{0}"]
    plain = ["call 415 555 0{0} now", "or 212-555-0{0}.", "ask (646) 555-0{0}"]
    texts = [t.format(100 + i) for i in range(10 * copies) for t in known + 3 * plain]
    texts.append("mail jo (at) x (dot) org")
    rows = personal_data.redact(table(spark, texts)).orderBy("doc_id").collect()
    got = {re.sub(r"m\d+|0\d+|1\d\d+", "", r.text) for r in rows if "part" not in r.text and "no 4" not in r.text}
    assert got == {"call [PHONE] now", "write to [EMAIL]", "or [PHONE].", "ask [PHONE]", "mail [EMAIL]", "no [CARD]"}
    assert all(r.text == t for r, t in zip(rows, texts) if t.startswith("part"))


def test_page_text_leaves_out_what_stands_beside_the_article(spark):
    page = ("<html><body><header>Site</header><nav><ul><li>Menu</ul></nav>{}"
            "<div class='comments'><p>First!</div><footer>&copy; us</footer>")
    main = "<div id=main><h1>A &amp; B</h1><p>One<br>two  <b>three</p>{}</div>"
    htmls = [page.format(main.format(f"<p>more {i}" * i)) for i in range(4)] + [None, ""]
    pages = spark.createDataFrame(
        [(i, "https://a.example/x" if i else None, h) for i, h in enumerate(htmls)],
        "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got[0] == "A & B\nOne two three" and got[2] == "A & B\nOne two three\nmore 2\nmore 2"
    assert got[4] == got[5] == "" and len(got) == 6
    _, parts = page_text.page_frame("<article>long text</article>" + "<h2>a<p>b" * 3)
    assert [part.token for part in parts] == ["#main", "(#h2#p)+"]


def page_texts(spark, htmls):
    pages = spark.createDataFrame(
        [(i, "https://a.example/x", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")
    return [r.text for r in page_text.extract_text(pages).orderBy("page_id").collect()]


def test_article_after_a_long_menu_is_found(spark):
    menu = "".join(f"<li>{i}<{'p' if i % 7 % 3 else 'hr'}>" for i in range(3000))
    page = "<body><div>Welcome</div><nav><ul>{}</ul></nav><article><p>Text {}</article>"
    assert page_texts(spark, [page.format(menu, i) for i in range(3)]) == ["Text 0", "Text 1", "Text 2"]


@pytest.mark.parametrize("main", ["<main><p>Long text {}</main>", "<div><h1>Long</h1><p>text {}</div>"])
def test_layout_named_after_its_sidebar_keeps_the_text(spark, main):
    page = ("<body><div>Hi</div><div class='site has-sidebar'>" + main + "<div class=sidebar>Ad</div></div>"
            "<div class=comments><article class=comment>No!</article></div>")
    got = page_texts(spark, [page.format(i) for i in range(3)])
    assert [" ".join(t.split()) for t in got] == ["Long text 0", "Long text 1", "Long text 2"]


@pytest.mark.parametrize("block_words", [2, 1_000_000])
def test_language_model_scores_match_counting(spark, monkeypatch, block_words):
    from math import log

    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)

    docs = table(spark, ["a b", "a b", "a c", None, ""])
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    total = 3 + 6  # words with the marks of the beginnings; the empty texts add two marks
    begin, a = 5, 3
    assert rows[0].score == pytest.approx((log(2 / begin) + log(1 / a)) / 2, rel=1e-5)
    unseen = log(0.4 * 1 / (total + 2))
    assert rows[2].score == pytest.approx((log(2 / begin) + unseen) / 2, rel=1e-5)
    assert rows[3].score is None and rows[4].n_words == 0


def test_every_word_of_a_large_vocabulary_has_its_own_count(spark):
    from collections import Counter
    from math import log

    # word i occurs once, or a hundred times if 500 divides i
    words = [f"w{i}" for i in range(60_000) for _ in range(1 if i % 500 else 100)]
    texts = [" ".join(words[at::700]) for at in range(700)]
    pairs, counts = Counter(), Counter()
    for text in texts:
        found = ["", *text.split()]
        counts.update(found)
        pairs.update(zip(found, found[1:]))

    def score(text):
        found = ["", *text.split()]
        own = Counter(zip(found, found[1:]))
        return sum(
            n * (log((pairs[a, b] - n) / counts[a]) if pairs[a, b] > n
                 else log(0.4 * counts[b] / counts.total()))
            for (a, b), n in own.items()
        ) / (len(found) - 1)

    rows = language_model.score_documents(table(spark, texts)).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(dict(enumerate(map(score, texts))), rel=1e-9)
